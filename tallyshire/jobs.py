"""All jobs by name. Each takes a session and an input folder, and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyshire.plans.economy import income, labour
from tallyshire.plans.geography import access, maps, outlines
from tallyshire.plans.ingest import catalog, csv_tables, directory, refresh, shop_lists
from tallyshire.plans.licences import (
    history,
    linkage,
    ownership,
    registry,
    shops,
    zip_matching,
)
from tallyshire.plans.markets import sizing
from tallyshire.plans.models import (
    comparison,
    dataset,
    deployment,
    forest,
    linear,
    segments,
    training,
)
from tallyshire.plans.panel import assembly, audits, features, reconciled, views
from tallyshire.plans.population import audit, profile
from tallyshire.plans.revenue import annual, feeds, reports, upkeep
from tallyshire.streaming import revenue, unemployment, workbooks

JOBS: dict[str, Callable[..., DataFrame | None]] = {
    job.__name__: job
    for job in (
        refresh.refresh_all,
        refresh.refresh_data_folder,
        catalog.csv_catalog_scan,
        csv_tables.sales_csv_ingest,
        shop_lists.xlsx_grid_scan,
        shop_lists.pdf_grid_scan,
        shop_lists.document_tables_scan,
        shop_lists.shops_from_documents,
        shop_lists.licence_file_inventory,
        directory.html_table_scan,
        directory.zip_county_lookup,
        feeds.monthly_sales_clean,
        feeds.monthly_tax_clean,
        feeds.monthly_tax_indicators,
        annual.monthly_sales_with_tax,
        annual.annual_sales_tax,
        annual.sales_tax_reconciliation,
        reports.annualised_revenue,
        reports.approx_sales_quantiles,
        upkeep.monthly_sales_upsert,
        upkeep.annual_sales_tax_incremental,
        profile.population_profile,
        profile.expected_consumers_by_year,
        profile.age_bin_shares,
        audit.population_feed_audit,
        income.county_income,
        income.state_income,
        income.income_measure_counts,
        income.income_imputation,
        income.income_vs_state,
        labour.county_unemployment,
        labour.monthly_unemployment,
        labour.employment_stability,
        registry.licence_registry,
        registry.licence_list_layouts,
        shops.shops_by_year,
        shops.shops_all_pages,
        zip_matching.licence_counties,
        zip_matching.licence_zip_rejects,
        zip_matching.licence_zip_repair,
        zip_matching.licence_match_rates,
        history.licence_history,
        history.licence_churn,
        linkage.licence_record_linkage,
        linkage.licence_linkage_accuracy,
        ownership.licensee_concentration,
        ownership.approx_distinct_licensees,
        ownership.approx_frequent_licensees,
        assembly.county_year_panel,
        assembly.panel_with_gaps,
        reconciled.reconciled_panel,
        features.market_features,
        features.modeling_set,
        views.panel_preview,
        views.panel_search_page,
        audits.panel_key_audit,
        audits.panel_missing_profile,
        audits.county_name_reconcile,
        sizing.revenue_per_capita,
        sizing.market_forecast,
        sizing.supportable_shop_counts,
        training.revenue_model,
        deployment.stored_model_scoring,
        dataset.minmax_scaled_features,
        dataset.feature_correlations,
        linear.linear_coefficients,
        linear.linear_actual_vs_predicted,
        linear.linear_rmse,
        linear.walk_forward_backtest,
        linear.best_new_retail_counties,
        linear.robust_revenue_regression,
        forest.forest_holdout_predictions,
        forest.forest_oob_score,
        forest.forest_feature_importances,
        forest.unserved_county_scores,
        forest.next_shop_revenue,
        comparison.model_comparison,
        segments.county_market_clusters,
        segments.retail_presence_classifier,
        outlines.geometry_scan,
        outlines.county_adjacency,
        access.retail_access_score,
        access.retail_access_hops,
        access.unserved_regions,
        maps.map_layer,
        maps.map_layers_all_years,
        maps.opportunity_map_layer,
        revenue.stream_annual_sales,
        revenue.stream_sales_tax_join,
        revenue.stream_sales_lateness,
        unemployment.stream_latest_unemployment,
        workbooks.stream_shop_counts,
    )
}
