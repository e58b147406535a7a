"""Ingestion jobs for raw files: CSV, workbooks, PDFs and web pages."""
