"""Sources and sinks: typed table readers, table and model writers."""

from farelens.sources.tables import (
    read_table,
    read_trip_records,
    read_taxi_zones,
    read_weather_daily,
    read_zone_aliases,
    read_tool_requests,
    read_enriched_trips,
    read_integrated_trips,
    table_path,
)

__all__ = [
    "read_table", "read_trip_records", "read_taxi_zones", "read_weather_daily",
    "read_zone_aliases", "read_tool_requests", "read_enriched_trips",
    "read_integrated_trips", "table_path",
    
]
