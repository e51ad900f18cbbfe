"""Order-level predictions of days to ship and return probability."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, log1p

from ordermart.functions.dates import date_key_to_date, placed_before
from ordermart.model.star import with_dimension_attributes
from ordermart.predictions.mixed_model import MixedModel

_ORDER_TIME_FEATURES = {
    "plant": "string(plant_key)",
    "region": "region",
    "segment": "sales_segment",
    "category": "category",
    "size": "log10(greatest(quantity, 1))",
}

SHIPPING_MODEL = MixedModel(
    features={
        **_ORDER_TIME_FEATURES,
        "route": "plant_key || '>' || region",
        "month": "monthname(order_date)",
        "weekday": "dayname(order_date)",
    },
    effects={"vendor_key": 3, "product_key": 30},
)

RETURN_MODEL = MixedModel(
    features={
        **_ORDER_TIME_FEATURES,
        "price": "log10(greatest(unit_price_usd, 1))",
        "discount": "least(greatest(discount_pct, 0), 1)",
        "wait": "log1p(days_to_ship)",
    },
    effects={"vendor_key": 100, "product_key": 150},
    logistic=True,
)


def predict_days_to_ship(
    fact: DataFrame, customers: DataFrame, products: DataFrame, cutoff: date
) -> DataFrame:
    """Predict days to ship for orders from ``cutoff`` onward, using features known at order time.

    The model is fitted on a log scale, which reduces the influence of rare long delays and
    keeps predictions close to the median.
    """
    train_df, test_df = _train_test_split(fact, customers, products, cutoff)
    labelled_df = train_df.withColumn("label", log1p("days_to_ship"))
    scored = SHIPPING_MODEL.fit_predict(labelled_df, test_df, "order_id")
    return scored.selectExpr(
        "order_id",
        "days_to_ship AS actual_days",
        "if(prediction < 0, 0, expm1(prediction)) AS predicted_days",
    )


def predict_returns(
    fact: DataFrame, customers: DataFrame, products: DataFrame, cutoff: date
) -> DataFrame:
    """Predict the return probability of each delivered or returned order from ``cutoff`` onward."""
    completed_orders = fact.filter(
        "fulfillment_status IN ('Delivered', 'Returned')"
    ).withColumn("returned", expr("fulfillment_status = 'Returned'"))
    train_df, test_df = _train_test_split(completed_orders, customers, products, cutoff)
    labelled_df = train_df.withColumn("label", expr("double(returned)"))
    scored = RETURN_MODEL.fit_predict(labelled_df, test_df, "order_id")
    return scored.selectExpr("order_id", "returned", "prediction AS return_probability")


def _train_test_split(
    fact: DataFrame, customers: DataFrame, products: DataFrame, cutoff: date
) -> list[DataFrame]:
    """Split orders into train (before ``cutoff``) and test sets, joined to dimension attributes."""
    orders = fact.withColumn("order_date", date_key_to_date())
    dimensions = (
        customers.select("customer_key", "region", "sales_segment"),
        products.select("product_key", "category"),
    )
    is_train = placed_before(cutoff)
    return [
        with_dimension_attributes(orders.filter(condition), *dimensions)
        for condition in (is_train, ~is_train)
    ]
