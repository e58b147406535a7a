"""Population by age and expected consumer estimates."""
