"""Depot file feed definitions, each with its file format and target staging table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starwright.sources.delimited import decode_delimited
from starwright.sources.deliveries import read_deliveries
from starwright.sources.tables import RAW_COLUMNS
from starwright.sources.workbooks import decode_workbooks
from starwright.sources.xml_records import decode_xml
from starwright.storage.files import Folder

# Both customer feeds share one record schema; each staging table selects its own columns from it.
CUSTOMER_FIELDS = (
    "customer_id",
    "full_name",
    "company_name",
    "birth_date",
    "city",
    "state",
    "postal_code",
)


@dataclass(frozen=True)
class Feed:
    """An inbound file feed. Records use `fields` if set, otherwise the staging table's columns."""

    name: str
    table: str
    decoder: Callable[[DataFrame, Sequence[str]], DataFrame]
    fields: Sequence[str] = ()

    def files(self, inbound_files: DataFrame) -> DataFrame:
        """Return the files that belong to this feed."""
        return inbound_files.filter(col("feed") == self.name)

    def decode(self, inbound_files: DataFrame) -> DataFrame:
        """Decode this feed's files into string records with `file_name` and any error `reason`."""
        return self.decoder(
            self.files(inbound_files), self.fields or RAW_COLUMNS[self.table]
        )


_decode_customers = partial(decode_xml, row_tag="customer")

REGIONS = Feed("regions", "raw_geography", partial(decode_delimited, separator="|"))
PRODUCTS = Feed("products", "raw_products", partial(decode_delimited, separator="\t"))
STOCK = Feed("stock", "raw_stock", partial(decode_delimited, separator=";"))
RETAIL = Feed("retail", "raw_retail", _decode_customers, CUSTOMER_FIELDS)
WHOLESALE = Feed("wholesale", "raw_wholesale", _decode_customers, CUSTOMER_FIELDS)
EMPLOYEES = Feed(
    "employees", "raw_employees", partial(decode_workbooks, skip_header=True)
)
HOLIDAYS = Feed(
    "holidays", "raw_holidays", partial(decode_workbooks, skip_header=False)
)

ALL_FEEDS = (REGIONS, PRODUCTS, STOCK, RETAIL, WHOLESALE, EMPLOYEES, HOLIDAYS)


def read_feed_files(
    spark: SparkSession, deliveries_dir: str, charset: str
) -> list[DataFrame]:
    """Read one `inbound_files` DataFrame per subdirectory; each must be named after a feed."""
    folder = Folder(spark, deliveries_dir)
    known_feeds = [feed.name for feed in ALL_FEEDS]
    if not folder.exists():
        raise FileNotFoundError(deliveries_dir)
    feed_names = [name for name in folder.names() if not name.startswith(("_", "."))]
    if unknown_feeds := sorted(set(feed_names) - set(known_feeds)):
        raise ValueError(
            f"{deliveries_dir} holds {unknown_feeds}, but the feeds are {known_feeds}"
        )
    return [
        read_deliveries(spark, (folder / name).path, name, charset)
        for name in feed_names
    ]
