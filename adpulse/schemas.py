"""Column lists of the platform's tables and derived records."""

# Bid columns carried into click-through samples, in sample order.
BID_SAMPLE_COLUMNS = [
    "site", "categoryid", "region", "width", "height", "stype", "position", "bkid",
    "mid", "dt", "pf", "min_cpm", "bklevel", "plantype", "grouptype", "nt", "browser",
    "kernel", "dtbrand", "dtmodel",
]

# Impression columns carried into click-through samples, in sample order.
IMPRESSION_SAMPLE_COLUMNS = [
    "month", "week", "dayofweek", "hour", "channel", "cid", "adgroupid", "tp",
    "planid", "svs", "baseprice",
]

SAMPLE_COLUMNS = ["dateline", "request_id", *BID_SAMPLE_COLUMNS,
                  *IMPRESSION_SAMPLE_COLUMNS, "clicked"]

# Sample columns that a training export leaves out.
TRAINING_DROPPED_COLUMNS = ["dateline", "request_id", "month", "week", "tp"]

TRAINING_COLUMNS = [c for c in SAMPLE_COLUMNS if c not in TRAINING_DROPPED_COLUMNS]

# Field order of a key=value ad log line: 30 values, then one ignored token.
AD_LOG_FIELDS = [
    "logdatetime", "reqid", "appid", "codeid", "src", "winprice", "reqtime", "ip",
    "ua", "ostype", "dt", "imei", "idfa", "androidid", "ot", "osver", "vendor",
    "model", "appver", "adid", "mac", "creativetype", "adw", "adh", "title", "desc",
    "sw", "sh", "ct", "clcurl",
]

CREATIVE_COLUMNS = [
    "adid", "id", "adtype", "width", "height", "channel", "imgsrc", "imgsrcmd5",
    "title", "desc", "createtime", "updatetime",
]

# Ad log columns kept after the creative join (the log's own title and desc are dropped).
LABELLED_LOG_EVENT_COLUMNS = [c for c in AD_LOG_FIELDS if c not in ("adid", "title", "desc")]

LABELLED_LOG_COLUMNS = ["log_day", *CREATIVE_COLUMNS, *LABELLED_LOG_EVENT_COLUMNS, "label"]

# Bid columns used as model features, in feature order.
INDEXED_FEATURE_COLUMNS = ["channel", "hour", "dt", "pf", "nt", "browser", "kernel",
                           "dtbrand", "dtmodel"]
ONE_HOT_FEATURE_COLUMNS = ["channel", "hour", "region", "dt", "pf", "nt", "browser",
                           "kernel", "dtbrand", "dtmodel"]
CATEGORY_COLUMNS = ["channel", "dt", "pf", "nt", "browser", "kernel", "dtbrand",
                    "dtmodel", "region"]
