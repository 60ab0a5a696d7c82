"""Library queries paired with the SQL that states their results."""

from pathlib import Path

from quayside.plans import bronze, commerce, flight_sql, flights, sensors, separation, tracks

PLANS = Path(commerce.__file__).parent


def sql_file(name: str) -> str:
    return (PLANS / f"{name}.sql").read_text()


COMMERCE = {
    "silver_customers": (commerce.silver_customers, sql_file("silver_customers")),
    "silver_products": (commerce.silver_products, sql_file("silver_products")),
    "silver_geolocation": (commerce.silver_geolocation, sql_file("silver_geolocation")),
    "silver_orders": (commerce.silver_orders, sql_file("silver_orders")),
    "silver_order_items": (commerce.silver_order_items, sql_file("silver_order_items")),
    "silver_order_payments": (commerce.silver_order_payments, sql_file("silver_order_payments")),
    "silver_order_reviews": (commerce.silver_order_reviews, sql_file("silver_order_reviews")),
    "gold_delivery_performance": (commerce.gold_delivery_performance, sql_file("gold_delivery_performance")),
    "gold_customer_satisfaction": (commerce.gold_customer_satisfaction, sql_file("gold_customer_satisfaction")),
    "gold_seller_revenue": (commerce.gold_seller_revenue, sql_file("gold_seller_revenue")),
    "order_totals": (commerce.order_totals_report, sql_file("order_totals")),
    "customer_id_suffix": (commerce.customer_id_suffixes, sql_file("customer_id_suffix")),
    "merge_listed_columns": (commerce.merge_listed_columns_job, sql_file("merge_listed_columns")),
    "order_status_by_month": (commerce.order_status_by_month, sql_file("order_status_by_month")),
    "land_facts_by_event_day": (bronze.land_facts_by_event_day, sql_file("land_facts_by_event_day")),
    "land_child_facts_by_parent_day": (bronze.land_child_facts_by_parent_day, sql_file("land_child_facts_by_parent_day")),
    "land_dimension_snapshot": (bronze.land_dimension_snapshot, sql_file("land_dimension_snapshot")),
    "land_reference_snapshot": (bronze.land_reference_snapshot, sql_file("land_reference_snapshot")),
    "incremental_partition_scan": (bronze.incremental_partition_scan, sql_file("incremental_partition_scan")),
    "read_touched_partitions": (bronze.read_touched_order_lines, sql_file("read_touched_partitions")),
    "read_table_as_of": (bronze.read_geolocation_as_of, sql_file("read_table_as_of")),
    "append_silver_partition": (bronze.append_silver_partition, sql_file("append_silver_partition")),
}

FLIGHTS = {
    "clean_state_vectors": (flights.clean_state_vectors_job, sql_file("clean_state_vectors")),
    "registry_current_state": (flights.registry_current_state, sql_file("registry_current_state")),
    "flight_enrichment": (flights.flight_enrichment, flight_sql.FLIGHT_ENRICHMENT),
    "enrich_broadcast": (flights.enrich_broadcast_job, flight_sql.ENRICH_BROADCAST),
    "enrich_inner": (flights.enrich_inner_job, flight_sql.ENRICH_INNER),
    "telemetry_event_time": (flights.telemetry_event_time, flight_sql.TELEMETRY_EVENT_TIME),
    "latest_aircraft_state": (flights.latest_aircraft_state, flight_sql.LATEST),
    "active_flights": (flights.active_flights_job, flight_sql.ACTIVE_FLIGHTS),
    "active_flights_enriched": (flights.active_flights_enriched, flight_sql.ACTIVE_FLIGHTS_ENRICHED),
    "velocity_tumbling_windows": (flights.velocity_tumbling_windows, flight_sql.VELOCITY_TUMBLING_WINDOWS),
    "velocity_hopping_windows": (flights.velocity_hopping_windows, flight_sql.VELOCITY_HOPPING_WINDOWS),
    "velocity_sliding_windows": (flights.velocity_sliding_windows, flight_sql.VELOCITY_SLIDING_WINDOWS),
    "late_telemetry_drops": (flights.late_telemetry_drops, flight_sql.LATE_TELEMETRY_DROPS),
    "flight_contract_validation": (flights.flight_contract_validation, flight_sql.FLIGHT_CONTRACT_VALIDATION),
    "flight_state_pairs": (flights.flight_state_pairs_job, flight_sql.FLIGHT_STATE_PAIRS),
    "flight_track_summary": (tracks.flight_track_summary, flight_sql.FLIGHT_TRACK_SUMMARY),
    "aircraft_separation": (separation.aircraft_separation, flight_sql.AIRCRAFT_SEPARATION),
    "flight_feature_vectors": (flights.flight_feature_vectors, flight_sql.FLIGHT_FEATURE_VECTORS),
}

SENSORS = {
    "sensor_current_state": (sensors.sensor_current_state, sql_file("sensor_current_state")),
    "sensor_delta_state": (sensors.sensor_delta_state, sql_file("sensor_delta_state")),
    "sensor_history": (sensors.sensor_history, sql_file("sensor_history")),
    "sensor_device_summary": (sensors.sensor_device_summary, sql_file("sensor_device_summary")),
}
