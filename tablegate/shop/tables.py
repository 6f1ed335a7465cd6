"""Table definitions for the shop's users, products and orders."""

from __future__ import annotations

from decimal import Decimal
from importlib import resources

from pyspark.sql.types import DecimalType, DoubleType, IntegerType, LongType, StringType

from tablegate.functions.text import is_email
from tablegate.spec import Field, ForeignKey, Rule, Table

MAX_TEXT_LENGTH = 255

USERS = Table(
    "users",
    fields=(
        Field("id", LongType()),
        Field("name", StringType(), max_length=MAX_TEXT_LENGTH),
        Field("email", StringType(), max_length=MAX_TEXT_LENGTH, unique=True),
    ),
    rules=(Rule("bad_email", "email", is_email),),
    tie_break=("email", "name"),
)

# The rule checks the raw price, while the minimum checks it after rounding to cents. So 0.004 passes
# row validation but then violates the minimum, which rejects the whole load.
PRODUCTS = Table(
    "products",
    fields=(
        Field("id", LongType()),
        Field("name", StringType(), max_length=MAX_TEXT_LENGTH),
        Field(
            "price", DecimalType(12, 2), read_as=DoubleType(), minimum=Decimal("0.01")
        ),
    ),
    rules=(Rule("bad_price", "price", lambda price: price > 0),),
    tie_break=("price", "name"),
)

ORDERS = Table(
    "orders",
    fields=(
        Field("id", LongType()),
        Field("user_id", LongType()),
        Field("product_id", LongType()),
        Field("quantity", IntegerType(), minimum=1),
    ),
    rules=(
        Rule(
            "low_quantity",
            "quantity",
            lambda quantity: quantity >= 1,
            status="low_quantity",
        ),
    ),
    foreign_keys=(
        ForeignKey("user_id", USERS, label="user"),
        ForeignKey("product_id", PRODUCTS, label="product"),
    ),
    tie_break=("quantity", "user_id", "product_id"),
)

TABLES = (USERS, PRODUCTS, ORDERS)

_VIEWS_FOLDER = resources.files("tablegate.shop") / "views"
REPORT_VIEWS = _VIEWS_FOLDER / "reports.sql"
DATABASE_REPORT_VIEWS = _VIEWS_FOLDER / "database_reports.sql"
BIG_BUYER_VIEWS = _VIEWS_FOLDER / "big_buyers.sql"
REPEAT_PURCHASE_VIEWS = (
    _VIEWS_FOLDER / "repeat_purchases.sql",
    _VIEWS_FOLDER / "withdraw_repeat_purchases.sql",
)
