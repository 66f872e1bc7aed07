"""Column layouts shared across the package."""

from pyspark.sql import types as T

#: The seven location and owner fields carried by readings, hops and nodes.
GEO_COLUMNS = ["country", "region", "city", "longitude", "latitude", "isp", "org"]

#: Text fields of a reading message, in message order.
READING_TEXT_COLUMNS = ["ip"] + GEO_COLUMNS

#: The eleven fields of a reading, in message order.
READING_COLUMNS = READING_TEXT_COLUMNS + ["level", "signal_strength", "signal_noise"]

#: The keyed device table: the reading fields plus the health flag.
DEVICE_COLUMNS = READING_COLUMNS + ["health_status"]

DEVICE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in READING_TEXT_COLUMNS]
    + [T.StructField("level", T.IntegerType()),
       T.StructField("signal_strength", T.FloatType()),
       T.StructField("signal_noise", T.FloatType()),
       T.StructField("health_status", T.IntegerType())])

#: Raw signal messages as a broker delivers them.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
])

#: One health row per accepted reading.
HEALTH_COLUMNS = ["seq", "ip", "avg_strength", "strengths", "avg_noise", "noises", "health_status"]

#: Header of the pipe-delimited hop log.
HOP_LOG_HEADER = ("iteration|level|ip_address|response_time|"
                  "country|region|city|longitude|latitude|isp|org")

#: Header of the pipe-delimited node file.
NODE_FILE_HEADER = "ip_address|country|region|city|longitude|latitude|isp|org|level"

NODE_COLUMNS = ["ip"] + GEO_COLUMNS + ["level"]

NODE_FILE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ["ip"] + GEO_COLUMNS]
    + [T.StructField("level", T.IntegerType())])

#: Cable-modem telemetry columns in file order, with their typed form.
MODEM_COLUMNS = [
    ("equip_addr", "string"), ("site_id", "int"), ("acct_nbr", "string"),
    ("svc_catg_code", "string"), ("svc_ocurnc", "int"), ("actv_flag", "string"),
    ("hse_id", "bigint"), ("hse_nbr", "string"), ("node", "string"),
    ("equip_stats_snr_val", "double"), ("equip_stats_tx_val", "double"),
    ("equip_stats_rx_val", "double"), ("equip_stats_dtm_gmt", "timestamp"),
    ("serl_nbr", "string"), ("cmts_name", "string"), ("equip_stats_t3_val", "int"),
    ("port_type", "string"), ("item_nbr", "string"), ("equip_stats_fec_val", "bigint"),
    ("cm_icfr", "double"), ("ripples", "int"), ("upstrm_chnl_bandwidth", "double"),
    ("pre_eq_tap_9", "double"), ("pre_eq_tap_10", "double"), ("if_index", "int"),
]
