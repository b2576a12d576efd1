"""Product catalogue validation, cleaning and rule-based classification of free-text fields."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, create_map, lit

from starwright.functions.measures import CAPACITY
from starwright.functions.rules import Rules, classify, like_any
from starwright.functions.text import is_not_blank, normalize_id
from starwright.model.schema import DIM_PRODUCT
from starwright.operators.screening import ValidationResult, missing, screen


@dataclass(frozen=True)
class ProductRules:
    """LIKE patterns over a product's `detail` and `package`; the first matching rule applies."""

    categories: Rules
    diet: Sequence[str]
    presentations: Rules
    capacities: Mapping[str, Decimal]
    containers: Rules
    other_category: str
    other_container: str

    def attributes(self) -> dict[str, Column]:
        """Return the product dimension's derived columns, computed from untruncated raw text."""
        cleaned_package = DIM_PRODUCT.clean("presentation", "package")
        matched_presentation = classify("package", self.presentations, None)
        capacity_map = create_map(
            *(lit(value) for pair in self.capacities.items() for value in pair)
        )
        return {
            "category": classify("detail", self.categories, self.other_category),
            "presentation": coalesce(matched_presentation, cleaned_package),
            "container": classify("package", self.containers, self.other_container),
            "is_diet": like_any("detail", self.diet),
            "capacity_litres": coalesce(
                capacity_map[matched_presentation], lit(0)
            ).cast(CAPACITY),
        }


# The distributor's classification rules. The patterns are deliberately broad to match historical
# reports: 'Chocolate' matches cola, '250 ml' maps to two litres, and any package containing an L
# is classified as a bottle.
STANDARD_RULES = ProductRules(
    categories={
        "Cola": ["%cola%"],
        "Beer": ["%beer%", "%cerveza%"],
        "Soda": ["%soda%", "%gaseosa%"],
        "Juices": ["%juice%", "%jugo%"],
        "Energy Drinks": ["%energy%", "%monster%", "%red bull%"],
    },
    diet=["%diet%", "%zero%", "%light%"],
    presentations={
        "Botella 1L": ["%1%l%"],
        "Botella 2L": ["%2%l%"],
        "Botella 670cm3": ["%670%cm3%", "%670%cc%"],
        "Lata 330cm3": ["%330%cm3%", "%330%cc%"],
        "Lata 500cm3": ["%500%cm3%", "%500%cc%"],
    },
    capacities={
        "Botella 1L": Decimal("1"),
        "Botella 2L": Decimal("2"),
        "Botella 670cm3": Decimal("0.67"),
        "Lata 330cm3": Decimal("0.33"),
        "Lata 500cm3": Decimal("0.5"),
    },
    containers={
        "Botella": ["%l%", "%670%"],
        "Lata": ["%can%", "%330%", "%500%"],
    },
    other_category="Otros",
    other_container="No Especificado",
)


def validate_products(raw_products: DataFrame) -> ValidationResult:
    """Split raw products into accepted and rejected rows, requiring an id, detail and package."""
    rejection_rules = {
        **missing("product_id", "detail", "package"),
        "blank product_id": ~is_not_blank("product_id"),
    }
    return screen(raw_products, rejection_rules)


def clean_products(
    raw_products: DataFrame, rules: ProductRules = STANDARD_RULES
) -> ValidationResult:
    """Build product dimension rows without surrogate keys. Duplicate ids are preserved."""
    valid_df, rejected_df = validate_products(raw_products)
    cleaned_columns = {
        name: DIM_PRODUCT.clean(name) for name in ("product_id", "detail")
    }
    products = valid_df.withColumns({**cleaned_columns, **rules.attributes()})
    return ValidationResult(products.select(*DIM_PRODUCT.attributes), rejected_df)


def product_attributes(raw_products: DataFrame, *columns: str) -> DataFrame:
    """Return the normalized `product_id` and requested attributes of each valid product row."""
    products = clean_products(raw_products).accepted
    return products.select(normalize_id("product_id").alias("product_id"), *columns)
