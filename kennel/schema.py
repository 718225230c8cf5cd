"""Column specification of the sales data.

One list drives the typed wide table, the text CSV rows, the JSON sale message and
the validation order, so batch loads, checks and streams agree on names and types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
MONEY_SUM = T.DecimalType(22, 2)


@dataclass(frozen=True)
class Field:
    """One source field of a sale.

    kind is one of "text", "int" (32-bit), "id" (64-bit), "decimal" or "date".
    json is the camelCase name in a sale message, or None when messages omit it.
    """

    name: str
    kind: str
    optional: bool = False
    json: str | None = None

    @property
    def spark_type(self) -> T.DataType:
        return {
            "text": T.StringType(),
            "int": T.IntegerType(),
            "id": T.LongType(),
            "decimal": MONEY,
            "date": T.DateType(),
        }[self.kind]


def _f(name: str, kind: str = "text", optional: bool = False, json: str | None = None) -> Field:
    return Field(name, kind, optional, json)


# The 50 source columns of a sales export, in file order (after the generated internal_id).
SOURCE_FIELDS: list[Field] = [
    _f("id", "id", optional=True),
    _f("customer_first_name", json="customerFirstName"),
    _f("customer_last_name", json="customerLastName"),
    _f("customer_age", "int", json="customerAge"),
    _f("customer_email", optional=True, json="customerEmail"),
    _f("customer_country", json="customerCountry"),
    _f("customer_postal_code", optional=True, json="customerPostalCode"),
    _f("customer_pet_type", json="customerPetType"),
    _f("customer_pet_name", json="customerPetName"),
    _f("customer_pet_breed", json="customerPetBreed"),
    _f("seller_first_name", json="sellerFirstName"),
    _f("seller_last_name", json="sellerLastName"),
    _f("seller_email", optional=True, json="sellerEmail"),
    _f("seller_country", json="sellerCountry"),
    _f("seller_postal_code", optional=True, json="sellerPostalCode"),
    _f("product_name", json="productName"),
    _f("product_category", json="productCategory"),
    _f("product_price", "decimal", json="productPrice"),
    _f("product_quantity", "int", json="productQuantity"),
    _f("sale_date", "date", json="saleDate"),
    _f("sale_customer_id", "id"),
    _f("sale_seller_id", "id"),
    _f("sale_product_id", "id"),
    _f("sale_quantity", "int", json="saleQuantity"),
    _f("sale_total_price", "decimal", json="saleTotalPrice"),
    _f("store_name", json="storeName"),
    _f("store_location", json="storeLocation"),
    _f("store_city", json="storeCity"),
    _f("store_state", optional=True, json="storeState"),
    _f("store_country", json="storeCountry"),
    _f("store_phone", optional=True, json="storePhone"),
    _f("store_email", optional=True, json="storeEmail"),
    _f("pet_category", json="petCategory"),
    _f("product_weight", "decimal", json="productWeight"),
    _f("product_color", json="productColor"),
    _f("product_size", json="productSize"),
    _f("product_brand", json="productBrand"),
    _f("product_material", json="productMaterial"),
    _f("product_description", json="productDescription"),
    _f("product_rating", "decimal", json="productRating"),
    _f("product_reviews", "int", json="productReviews"),
    _f("product_release_date", "date", json="productReleaseDate"),
    _f("product_expiry_date", "date", json="productExpiryDate"),
    _f("supplier_name", json="supplierName"),
    _f("supplier_contact", json="supplierContact"),
    _f("supplier_email", optional=True, json="supplierEmail"),
    _f("supplier_phone", optional=True, json="supplierPhone"),
    _f("supplier_address", json="supplierAddress"),
    _f("supplier_city", json="supplierCity"),
    _f("supplier_country", json="supplierCountry"),
]

FIELD_BY_NAME: dict[str, Field] = {f.name: f for f in SOURCE_FIELDS}
SOURCE_COLUMNS: list[str] = [f.name for f in SOURCE_FIELDS]

# The typed wide sales table: generated load number, then the source columns.
WIDE_COLUMNS: list[str] = ["internal_id", *SOURCE_COLUMNS]
WIDE_SCHEMA = T.StructType(
    [T.StructField("internal_id", T.LongType(), False)]
    + [T.StructField(f.name, f.spark_type, True) for f in SOURCE_FIELDS]
)

# Raw text rows of CSV export files: file name, 1-based record position, 50 text fields.
CSV_ROW_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType(), False), T.StructField("row_in_file", T.LongType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in SOURCE_COLUMNS]
)

# The nine optional contact and address fields; every other text field is required.
OPTIONAL_TEXT: list[str] = [f.name for f in SOURCE_FIELDS if f.optional and f.kind == "text"]

# Fields of a sale message after internalId, in message order.
MESSAGE_ORDER: list[str] = [
    "customerPetType", "customerPetName", "customerPetBreed", "customerFirstName",
    "customerLastName", "customerAge", "customerEmail", "customerCountry",
    "customerPostalCode", "storeName", "storeLocation", "storeCity", "storeState",
    "storeCountry", "storePhone", "storeEmail", "supplierName", "supplierContact",
    "supplierEmail", "supplierPhone", "supplierAddress", "supplierCity", "supplierCountry",
    "productName", "productCategory", "productPrice", "productQuantity", "productWeight",
    "productColor", "productSize", "productBrand", "productMaterial", "productDescription",
    "productRating", "productReviews", "productReleaseDate", "productExpiryDate",
    "sellerFirstName", "sellerLastName", "sellerEmail", "sellerCountry", "sellerPostalCode",
    "saleDate", "saleQuantity", "saleTotalPrice", "petCategory",
]
FIELD_BY_JSON: dict[str, Field] = {f.json: f for f in SOURCE_FIELDS if f.json}
MESSAGE_FIELDS: list[Field] = [FIELD_BY_JSON[j] for j in MESSAGE_ORDER]
REQUIRED_MESSAGE_FIELDS: list[Field] = [f for f in MESSAGE_FIELDS if not f.optional]

# The three source ids that messages leave out; the CSV load checks them after the message fields.
SOURCE_ID_FIELDS: list[Field] = [FIELD_BY_NAME[c] for c in ("id", "sale_customer_id", "sale_seller_id", "sale_product_id")]

# Order in which the CSV load reports the first failing field of a row.
LOAD_CHECK_ORDER: list[Field] = REQUIRED_MESSAGE_FIELDS + SOURCE_ID_FIELDS

INT_FIELDS: list[str] = [f.name for f in SOURCE_FIELDS if f.kind == "int"]
DECIMAL_FIELDS: list[str] = [f.name for f in SOURCE_FIELDS if f.kind == "decimal"]
DATE_FIELDS: list[str] = [f.name for f in SOURCE_FIELDS if f.kind == "date"]
ID_FIELDS: list[str] = [f.name for f in SOURCE_FIELDS if f.kind == "id"]

# Snowflake tables: name, key column, and attribute columns copied from the wide table.
DIMENSIONS: dict[str, tuple[str, list[str]]] = {
    "dim_customer_pet": ("pet_id", ["customer_pet_type", "customer_pet_name", "customer_pet_breed"]),
    "dim_customer": (
        "customer_id",
        ["customer_first_name", "customer_last_name", "customer_age", "customer_email",
         "customer_country", "customer_postal_code"],
    ),
    "dim_store": (
        "store_id",
        ["store_name", "store_location", "store_city", "store_state", "store_country",
         "store_phone", "store_email"],
    ),
    "dim_supplier": (
        "supplier_id",
        ["supplier_name", "supplier_contact", "supplier_email", "supplier_phone",
         "supplier_address", "supplier_city", "supplier_country"],
    ),
    "dim_product": (
        "product_id",
        ["product_name", "product_category", "product_price", "product_quantity", "product_weight",
         "product_color", "product_size", "product_brand", "product_material",
         "product_description", "product_rating", "product_reviews", "product_release_date",
         "product_expiry_date"],
    ),
    "dim_seller": (
        "seller_id",
        ["seller_first_name", "seller_last_name", "seller_email", "seller_country", "seller_postal_code"],
    ),
}
FACT_COLUMNS: list[str] = [
    "sale_id", "sale_date", "sale_customer_id", "sale_seller_id", "sale_product_id",
    "sale_store_id", "sale_supplier_id", "sale_quantity", "sale_total_price", "pet_category",
]
# Parents are written before children so that no stored row points at a missing one: first the
# tables with no foreign keys, then customers (which point at pets), then the fact. Tables of one
# level do not depend on each other and may be written together.
STAR_WRITE_LEVELS: list[list[str]] = [
    ["dim_customer_pet", "dim_store", "dim_supplier", "dim_product", "dim_seller"],
    ["dim_customer"],
    ["fact_sale"],
]
STAR_WRITE_ORDER: list[str] = [t for level in STAR_WRITE_LEVELS for t in level]
