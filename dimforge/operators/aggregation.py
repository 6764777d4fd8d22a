"""The order line fact aggregate: staged discount details collapsed to order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.functions import to_day

SUM_MONEY = "decimal(38,2)"

# Grouping keys after the day of the order, in output order.
FACT_KEYS = [
    "OrderId",
    "OrderLineId",
    "MerchantId",
    "ProductCode",
    "CurrencyCode",
    "UnitPrice",
    "SalesCampaignId",
    "OrderLineItemStatusName",
]

FACT_MEASURES = [
    "OrderLineTotalQuantity",
    "OrderLineTotalItemPrice",
    "OrderLineTotalItemDiscount",
    "OrderLineTotalItemTyDiscount",
    "OrderLineTotalAmountWoVat",
    "OrderLineTotalAmountVat",
    "OrderLineTotalVatBaseAmount",
    "OrderLineItemTax",
]


def aggregate_order_lines(lines: DataFrame) -> DataFrame:
    """Collapse staged discount details (``stage_order_lines``) to one row per order line.

    Keys are the calendar day of the order plus every line attribute, so null
    keys group together. Sums are exact decimals that skip nulls; quantity and
    VAT base repeat on each detail and therefore count once per detail. The tax
    measure is a difference of two sums, which differs from a sum of differences
    when either side has nulls. Partial aggregation runs before the shuffle.
    """
    qty = F.col("Quantity").cast("decimal(18,0)")
    price, discount = F.col("lineItemPrice"), F.col("lineItemDiscount")
    vat = F.col("VatBaseAmount")
    carry = ["batch_id"] if "batch_id" in lines.columns else []
    grouped = lines.groupBy(
        *carry, to_day("OrderDate").alias("OrderDate"), *FACT_KEYS
    ).agg(
        F.sum("Quantity").cast("bigint").alias("OrderLineTotalQuantity"),
        F.sum(price).cast(SUM_MONEY).alias("OrderLineTotalItemPrice"),
        F.sum(discount).cast(SUM_MONEY).alias("OrderLineTotalItemDiscount"),
        F.sum("lineItemTyDiscount").cast(SUM_MONEY).alias("OrderLineTotalItemTyDiscount"),
        F.sum(price * qty - qty * discount).cast(SUM_MONEY).alias("OrderLineTotalAmountWoVat"),
        F.sum(vat * qty - qty * discount).cast(SUM_MONEY).alias("OrderLineTotalAmountVat"),
        F.sum(vat).cast(SUM_MONEY).alias("OrderLineTotalVatBaseAmount"),
        (F.sum(price) - F.sum(vat)).cast(SUM_MONEY).alias("OrderLineItemTax"),
    )
    return grouped.select(
        *carry,
        "OrderDate",
        "OrderId",
        "OrderLineId",
        "MerchantId",
        "ProductCode",
        "CurrencyCode",
        "UnitPrice",
        *FACT_MEASURES,
        "SalesCampaignId",
        "OrderLineItemStatusName",
    )
