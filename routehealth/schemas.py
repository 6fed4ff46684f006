"""Column names and schemas of the feeds, files and stored tables."""

LOCATION_FIELDS = ("country", "region", "city", "longitude", "latitude", "isp", "org")
SIGNAL_FIELDS = ("signal_strength", "signal_noise")
SIGNAL_TYPE = "decimal(12,4)"

# Field order of the pipe-delimited formats.
MESSAGE_FIELDS = ("ip", *LOCATION_FIELDS, "level", *SIGNAL_FIELDS)
HOP_FIELDS = ("iteration", "level", "ip", "response_time", *LOCATION_FIELDS)
NODE_FIELDS = ("ip", *LOCATION_FIELDS, "level")

DEVICE_FIELDS = (*MESSAGE_FIELDS, "health_status")

DEVICE_SCHEMA = (
    "ip string, country string, region string, city string, longitude string, latitude string, "
    f"isp string, org string, level int, signal_strength {SIGNAL_TYPE}, "
    f"signal_noise {SIGNAL_TYPE}, health_status int"
)
TOPOLOGY_SCHEMA = "topology string"
MESSAGE_SCHEMA = (
    "seq bigint, topic string, msg_key string, sent_at timestamp_ntz, payload string"
)
# In a partitioned log, a message is identified by its topic, partition and offset.
LOGGED_MESSAGE_SCHEMA = f"{MESSAGE_SCHEMA}, log_partition int, log_offset bigint"
CAPTURE_SCHEMA = (
    "trace_id bigint, collector_id bigint, iteration int, started_at timestamp_ntz, "
    "request_json string, trace_text string"
)
GEO_RESPONSE_SCHEMA = "ip string, fetched_at timestamp_ntz, body string"
LINE_SCHEMA = "file_id bigint, line_no int, line_text string"
PLANT_SCHEMA = "device_id bigint, next_device_id bigint, device_type string, node string, hse_id bigint"

# The 25 columns of a cable modem export, in file order.
EQUIPMENT_TYPES = {
    "equip_addr": "string",
    "site_id": "bigint",
    "acct_nbr": "string",
    "svc_catg_code": "string",
    "svc_ocurnc": "int",
    "actv_flag": "string",
    "hse_id": "bigint",
    "hse_nbr": "string",
    "node": "string",
    "equip_stats_snr_val": "double",
    "equip_stats_tx_val": "double",
    "equip_stats_rx_val": "double",
    "equip_stats_dtm_gmt": "string",
    "serl_nbr": "string",
    "cmts_name": "string",
    "equip_stats_t3_val": "int",
    "port_type": "string",
    "item_nbr": "string",
    "equip_stats_fec_val": "bigint",
    "cm_icfr": "double",
    "ripples": "int",
    "upstrm_chnl_bandwidth": "double",
    "pre_eq_tap_9": "double",
    "pre_eq_tap_10": "double",
    "if_index": "int",
}
EQUIPMENT_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in EQUIPMENT_TYPES.items()
)
# Holds the raw text of a modem line or message that does not match the equipment schema.
CORRUPT_RECORD_COLUMN = "malformed_text"

# Schemas of the Parquet tables in a data folder, keyed by table name.
TABLE_SCHEMAS = {
    "telemetry_messages": MESSAGE_SCHEMA,
    "device_info": DEVICE_SCHEMA,
    "device_topology": TOPOLOGY_SCHEMA,
    "route_lines": "file_id bigint, line_no int, topology string",
    "trace_captures": CAPTURE_SCHEMA,
    "geo_responses": GEO_RESPONSE_SCHEMA,
    "hop_log_lines": LINE_SCHEMA,
    "node_lines": LINE_SCHEMA,
    "equipment_readings": EQUIPMENT_SCHEMA,
    "plant_devices": PLANT_SCHEMA,
    "poi_requests": (
        "request_id bigint, requested_at timestamp_ntz, ips array<string>, plant_device_id bigint"
    ),
}
