"""Declared schemas of the landed tables.

Reading with a declared schema avoids inference jobs and keeps codes with leading zeros
(``mcc`` ``0742``, card numbers) as text. Timestamps are UTC instants (``TIMESTAMP``).
"""

from pyspark.sql import types as T

S, D, L, I, TS, DT, B = (T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(),
                         T.TimestampType(), T.DateType(), T.BooleanType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


PAYMENTS = _schema(
    ("transaction_id", S), ("ts", TS), ("txn_date", DT), ("ingested_at", TS),
    ("customer_id", S), ("card_number", S), ("card_type", S), ("entry_mode", S),
    ("channel", S), ("amount", D), ("currency", S), ("mcc", S), ("merchant_id", L),
    ("merchant_name", S), ("city", S), ("txn_lat", D), ("txn_lon", D), ("device_type", S),
    ("ip_address", S), ("auth_code", S), ("attempts", I), ("is_fraud", I),
)

SCORED_FEED = _schema(
    ("transaction_id", S), ("scored_at", TS), ("amount", D), ("is_fraud", I), ("score", D),
    ("challenger_score", D), ("model_version", S), ("channel", S),
)

LABEL_UPDATES = _schema(
    ("transaction_id", S), ("round_day", I), ("confirmed_at", TS), ("is_fraud", B),
    ("source", S),
)

ANALYST_TAGS = _schema(
    ("tag_id", L), ("transaction_id", S), ("analyst_id", L), ("tag", S), ("tagged_at", TS),
    ("note", S),
)

#: The raw merchant feed: every field still text, plus where the record came from.
FEED_RECORDS = _schema(
    ("transaction_id", S), ("timestamp", S), ("merchant_id", S), ("amount", S), ("channel", S),
    ("currency", S), ("fraud", S), ("mcc", S), ("card_number", S), ("source_file", S),
    ("line_no", I),
)

CARDHOLDERS = _schema(
    ("customer_id", S), ("first_name", S), ("last_name", S), ("age", I), ("postcode", S),
    ("city", S), ("home", T.StructType([T.StructField("lat", D), T.StructField("lon", D)])),
    ("num_products", I), ("customer_since", DT), ("segment", S), ("email", S),
)

CARDS = _schema(
    ("card_number", S), ("customer_id", S), ("card_type", S), ("card_expiry", S),
    ("issued_on", DT), ("status", S), ("credit_limit", D),
)

MERCHANTS = _schema(
    ("merchant_id", L), ("merchant_name", S), ("mcc", S), ("city", S), ("country", S),
    ("onboarded_on", DT), ("risk_tier", S),
)

MCC_CODES = _schema(("mcc", S), ("merchant_category", S))

TABLES = {
    "payments": PAYMENTS, "scored_feed": SCORED_FEED, "label_updates": LABEL_UPDATES,
    "analyst_tags": ANALYST_TAGS, "feed_records": FEED_RECORDS, "cardholders": CARDHOLDERS,
    "cards": CARDS, "merchants": MERCHANTS, "mcc_codes": MCC_CODES,
}
