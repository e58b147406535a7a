"""County geometry: adjacency, retail access and choropleth map layers."""
