"""A model that scores each store sales line by its chance of being returned.

Labels come from matched returns: a standardized sales line is positive when a
standardized store return has the same (ticket number, item). Features are the
line's own measures (quantity, prices, discount and profit rates), the month
and weekday of the sale, and attributes of its item and customer, joined in
from their dimensions. Lines are split by a hash of the ticket number, so the
hold-out set is stable across runs and a basket never straddles the split.
The model is Spark ML's logistic regression, fitted by distributed gradient
aggregation; the result is every line with its label, split and score.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.joins import bounded_broadcast
from tillroll.plans import contracts as C
from tillroll.plans.reports import latest_customers
from tillroll.plans.silver import silver_frame
from tillroll.sources.tables import row_counts
from tillroll.streaming.windowed import sale_day
from tillroll.workspace import run_dir

NUMERIC_FEATURES = (
    "quantity", "sales_price", "list_price", "discount_rate", "profit_rate", "coupon_rate", "net_paid",
    "month", "weekday", "item_price", "item_known", "customer_known", "preferred", "birth_year",
)
HOLDOUT_BUCKETS = 5  # one ticket in five is held out


def _ratio(a: str, b: str) -> F.Column:
    return F.when(F.col(b) != 0, F.col(a).cast("double") / F.col(b).cast("double")).otherwise(F.lit(0.0))


def labeled_lines(sales: DataFrame, returns: DataFrame, items: DataFrame, customers: DataFrame,
                  item_rows: int | None = None, customer_rows: int | None = None) -> DataFrame:
    """Every sales line with its features, the returned label and the split.

    Without a ticket number a line can't be matched to a return: it has no label and
    takes no part in training, but is scored like the others.
    """
    matched = F.col("ss_ticket_number").isNotNull()
    returned = returns.where(F.col("sr_ticket_number").isNotNull()).select(
        F.col("sr_ticket_number").alias("ss_ticket_number"), F.col("sr_item_sk").alias("ss_item_sk"),
        F.lit(1.0).alias("label"),
    ).distinct()
    item_side = bounded_broadcast(items.select(
        F.col("i_item_sk").alias("ss_item_sk"), F.col("i_current_price").alias("item_price"),
        F.upper(F.trim(F.col("i_category"))).alias("item_category"), F.lit(1.0).alias("item_known"),
    ).dropDuplicates(["ss_item_sk"]), known_rows=item_rows)
    customer_side = bounded_broadcast(customers.select(
        F.col("c_customer_sk").alias("ss_customer_sk"),
        F.when(F.upper(F.trim("c_preferred_cust_flag")) == "Y", 1.0).otherwise(0.0).alias("preferred"),
        F.coalesce(F.year("DOB").cast("double"), F.lit(0.0)).alias("birth_year"),
        F.lit(1.0).alias("customer_known"),
    ), known_rows=customer_rows)
    day = sale_day("ss_sold_date_sk")
    out = (
        sales.join(returned, ["ss_ticket_number", "ss_item_sk"], "left")
        .join(item_side, "ss_item_sk", "left")
        .join(customer_side, "ss_customer_sk", "left")
    )
    return out.select(
        F.col("ss_ticket_number").alias("ticket_number"), F.col("ss_item_sk").alias("item_sk"),
        F.when(matched, F.coalesce("label", F.lit(0.0))).alias("label"),
        F.when(~matched, "unlabelled")
        .when(F.abs(F.xxhash64("ss_ticket_number")) % HOLDOUT_BUCKETS == 0, "holdout").otherwise("train").alias("split"),
        F.col("ss_quantity").cast("double").alias("quantity"),
        F.col("ss_sales_price").cast("double").alias("sales_price"),
        F.col("ss_list_price").cast("double").alias("list_price"),
        _ratio("ss_ext_discount_amt", "ss_ext_list_price").alias("discount_rate"),
        _ratio("ss_net_profit", "ss_ext_sales_price").alias("profit_rate"),
        _ratio("ss_coupon_amt", "ss_ext_sales_price").alias("coupon_rate"),
        F.col("ss_net_paid").cast("double").alias("net_paid"),
        F.coalesce(F.month(day).cast("double"), F.lit(0.0)).alias("month"),
        F.coalesce(F.dayofweek(day).cast("double"), F.lit(0.0)).alias("weekday"),
        F.coalesce("item_price", F.lit(0.0)).alias("item_price"),
        F.coalesce("item_known", F.lit(0.0)).alias("item_known"),
        F.coalesce("item_category", F.lit("UNKNOWN")).alias("item_category"),
        F.coalesce("customer_known", F.lit(0.0)).alias("customer_known"),
        F.coalesce("preferred", F.lit(0.0)).alias("preferred"),
        F.coalesce("birth_year", F.lit(0.0)).alias("birth_year"),
    )


def propensity_pipeline(reg_param: float = 0.01) -> Pipeline:
    """Index and encode the category, assemble and scale the features, then logistic regression."""
    indexer = StringIndexer(inputCol="item_category", outputCol="category_index", handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=["category_index"], outputCols=["category_vector"], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=list(NUMERIC_FEATURES) + ["category_vector"], outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True)
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=50)
    return Pipeline(stages=[indexer, encoder, assembler, scaler, model])


def fit_and_score(lines: DataFrame, model_path: str) -> DataFrame:
    """Fit on the training split, save the model to ``model_path``, and score every line with it.

    Scoring uses the saved model as loaded back, the same one later runs would
    use; it carries no training summary, which would tie the scoring tasks to
    the session that fitted it.
    """
    propensity_pipeline().fit(lines.where(F.col("split") == "train")).write().overwrite().save(model_path)
    scored = PipelineModel.load(model_path).transform(lines)
    return scored.select(
        "ticket_number", "item_sk", F.col("label").cast("int").alias("returned"), "split",
        vector_to_array(F.col("probability"))[1].alias("return_probability"),
    )


def _bounds(spark: SparkSession, root: str) -> dict:
    counts = row_counts(spark, root, [C.ITEM.source, C.CUSTOMER.source])
    return {"item_rows": counts[C.ITEM.source], "customer_rows": counts[C.CUSTOMER.source]}


def return_propensity_model(spark: SparkSession, root: str) -> DataFrame:
    """Train on matched store returns and score every store sales line; the model is saved beside."""
    lines = labeled_lines(
        silver_frame(spark, root, C.STORE_SALES),
        silver_frame(spark, root, C.STORE_RETURNS),
        silver_frame(spark, root, C.ITEM_WITH_CURRENT),
        latest_customers(silver_frame(spark, root, C.CUSTOMER)),
        **_bounds(spark, root),
    )
    base = run_dir(spark, "return_propensity_model")
    lines.write.parquet(f"{base}/lines")
    return fit_and_score(spark.read.parquet(f"{base}/lines"), f"{base}/model")
