"""Column names and schemas shared by every layer."""

from pyspark.sql import types as T

# The eleven business columns of a transaction, in silver order.
BUSINESS_COLUMNS = [
    "step", "type", "amount",
    "nameOrig", "oldbalanceOrg", "newbalanceOrig",
    "nameDest", "oldbalanceDest", "newbalanceDest",
    "isFraud", "isFlaggedFraud",
]
INT_COLUMNS = ["step", "isFraud", "isFlaggedFraud"]
DOUBLE_COLUMNS = ["amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]
TEXT_COLUMNS = ["type", "nameOrig", "nameDest"]
# Raw columns that are parsed to numbers, in silver order.
NUMERIC_RAW_COLUMNS = [c for c in BUSINESS_COLUMNS if c not in TEXT_COLUMNS]

# Metadata that the landing feed adds to each raw line.
LANDING_COLUMNS = ["src_file", "landed_at"]

SILVER_SCHEMA = T.StructType(
    [
        T.StructField(
            c,
            T.IntegerType() if c in INT_COLUMNS
            else T.DoubleType() if c in DOUBLE_COLUMNS
            else T.StringType(),
        )
        for c in BUSINESS_COLUMNS
    ]
)

# Raw lines as the feed lands them: business columns as text plus landing metadata.
RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in BUSINESS_COLUMNS]
    + [T.StructField("src_file", T.StringType()), T.StructField("landed_at", T.TimestampType())]
)

# Transaction types that can carry fraud; features and the model only see these.
RISKY_TYPES = ("CASH_OUT", "TRANSFER")

# Numeric silver columns profiled for outliers (every numeric business column).
OUTLIER_COLUMNS = [
    "step", "amount", "oldbalanceOrg", "newbalanceOrig",
    "oldbalanceDest", "newbalanceDest", "isFraud", "isFlaggedFraud",
]
# Numeric silver columns of the correlation matrix (the older rule flag is left out).
CORRELATION_COLUMNS = [
    "step", "amount", "oldbalanceOrg", "newbalanceOrig",
    "oldbalanceDest", "newbalanceDest", "isFraud",
]

# The 22 derived feature columns, in output order, with their types.
FEATURE_COLUMNS = [
    ("errorBalanceOrig", "double"), ("errorBalanceDest", "double"),
    ("is_errorBalanceOrig", "int"), ("is_errorBalanceDest", "int"),
    ("is_transfer", "int"), ("is_cash_out", "int"),
    ("hour_of_day", "int"), ("day_of_week", "int"),
    ("orig_prev_step", "int"), ("orig_delta_step", "int"),
    ("dest_prev_step", "int"), ("dest_delta_step", "int"),
    ("dest_count_past", "bigint"), ("dest_sum_amount_past", "double"), ("dest_hist_fraud", "bigint"),
    ("dest_tx_count_1h", "bigint"), ("dest_amount_sum_1h", "double"),
    ("dest_tx_count_24h", "bigint"), ("dest_amount_sum_24h", "double"),
    ("is_all_orig_balance", "int"), ("is_dest_zero_init", "int"), ("is_org_zero_init", "int"),
]

# The 13 model inputs, in the order the classifier sees them.
MODEL_INPUTS = [
    "amount",
    "is_transfer",
    "is_cash_out",
    "hour_of_day",
    "day_of_week",
    "orig_prev_step",
    "orig_delta_step",
    "dest_prev_step",
    "dest_delta_step",
    "dest_tx_count_1h",
    "dest_amount_sum_1h",
    "is_dest_zero_init",
    "is_org_zero_init",
]

LABEL = "isFraud"

# Per-account summary read by the gold risk table.
USER_FEATURE_COLUMNS = ["user_id", "txn_count", "total_amount", "avg_amount", "fraud_count"]

# Evaluation summary columns, in report order.
METRIC_COLUMNS = [
    "Accuracy", "Prec_Normal", "Rec_Normal", "Prec_Fraud", "Rec_Fraud",
    "Macro_Recall", "F1_Score", "AUC",
]
METRICS_SCHEMA = T.StructType([T.StructField(c, T.DoubleType()) for c in METRIC_COLUMNS])
