"""Column names and types for order lines and the star schema built from them."""

from dataclasses import dataclass

# Maps each header in a complete export to its canonical column name.
EXPORT_HEADERS = {
    "Order ID": "order_id",
    "Order Date": "order_date",
    "Ship Date": "ship_date",
    "Ship Mode": "ship_mode",
    "Customer ID": "customer_id",
    "Customer Name": "customer_name",
    "Segment": "segment",
    "Country": "country",
    "City": "city",
    "State": "state",
    "Postal Code": "postal_code",
    "Region": "region",
    "Product ID": "product_id",
    "Category": "category",
    "Sub-Category": "sub_category",
    "Product Name": "product_name",
    "Sales": "sales",
    "Quantity": "quantity",
    "Discount": "discount",
    "Profit": "profit",
}

LINE_COLUMNS = tuple(EXPORT_HEADERS.values())
LINE_KEY = ("order_id", "product_id")
LABEL_COLUMNS = ("segment", "region", "category", "sub_category", "ship_mode")
DATE_COLUMNS = ("order_date", "ship_date")
AMOUNT_COLUMNS = ("sales", "discount", "profit")

# This key is not unique: it may appear under multiple countries or regions, each a separate location row.
LOCATION_JOIN_KEY = ("city", "state", "postal_code")


@dataclass(frozen=True)
class Dimension:
    """A dimension table definition: its surrogate key, attributes and natural key (``identity``)."""

    table: str
    key: str
    attributes: tuple[str, ...]
    identity: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.key, *self.attributes)


DATE = Dimension(
    table="dim_date",
    key="date_key",
    attributes=(
        "order_date",
        "order_year",
        "order_month",
        "order_month_name",
        "order_quarter",
    ),
    identity=("order_date",),
)
LOCATION = Dimension(
    table="dim_location",
    key="location_key",
    attributes=("country", "city", "state", "postal_code", "region"),
    identity=("country", "city", "state", "postal_code", "region"),
)
PRODUCT = Dimension(
    table="dim_product",
    key="product_key",
    attributes=("product_id", "product_name", "category", "sub_category"),
    identity=("product_id",),
)
CUSTOMER = Dimension(
    table="dim_customer",
    key="customer_key",
    attributes=("customer_id", "customer_name", "segment"),
    identity=("customer_id",),
)

# Listed in join order, smallest first.
DIMENSIONS = (DATE, LOCATION, PRODUCT, CUSTOMER)

FACT = "fact_orders"
FOREIGN_KEYS = ("date_key", "customer_key", "product_key", "location_key")
FACT_COLUMNS = (
    "order_id",
    *FOREIGN_KEYS,
    "ship_mode",
    "sales",
    "quantity",
    "discount",
    "profit",
    "profit_margin",
    "days_to_ship",
)

PRIMARY_KEYS = {
    **{dimension.table: dimension.key for dimension in DIMENSIONS},
    FACT: "fact_id",
}
STAR_TABLES = tuple(PRIMARY_KEYS)

# Declared schema constraints, enforced by strict loads and checked by the audits.
DECLARED_COLUMNS = {
    **{dimension.table: dimension.columns for dimension in DIMENSIONS},
    FACT: ("fact_id", *FACT_COLUMNS),
}
NATURAL_KEYS = {
    DATE.table: "order_date",
    PRODUCT.table: "product_id",
    CUSTOMER.table: "customer_id",
}
NULLABLE_COLUMNS = ("postal_code",)
DECLARED_TYPES = {
    "date_key": "bigint",
    "order_date": "date",
    "order_year": "smallint",
    "order_month": "tinyint",
    "order_month_name": "varchar(10)",
    "order_quarter": "tinyint",
    "location_key": "bigint",
    "country": "varchar(50)",
    "city": "varchar(100)",
    "state": "varchar(100)",
    "postal_code": "varchar(20)",
    "region": "varchar(30)",
    "product_key": "bigint",
    "product_id": "varchar(20)",
    "product_name": "varchar(200)",
    "category": "varchar(50)",
    "sub_category": "varchar(50)",
    "customer_key": "bigint",
    "customer_id": "varchar(20)",
    "customer_name": "varchar(100)",
    "segment": "varchar(30)",
    "fact_id": "bigint",
    "order_id": "varchar(30)",
    "ship_mode": "varchar(30)",
    "sales": "decimal(10,2)",
    "quantity": "tinyint",
    "discount": "decimal(4,2)",
    "profit": "decimal(10,2)",
    "profit_margin": "decimal(6,2)",
    "days_to_ship": "tinyint",
}
