"""Parse card entries from a feed: scalar fields and price lists with dynamic keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtide.feeds.responses import evaluate_once, explode_entries
from cardtide.functions import ragged_json as json


@dataclass(frozen=True)
class PriceListSpec:
    """Describes a nested card object that maps dynamic keys, such as variants or grades, to prices.

    The object at ``path`` is parsed into the array ``column``. Each struct holds the ``key``,
    normalized by ``normalize``, and the ``values``, each defined by its source field and reader.
    """

    column: str
    path: str
    key: str
    values: Mapping[str, tuple[str, json.FieldReader]]
    normalize: json.FieldReader = str


class CardReader:
    """Parses the card fields at the given dotted paths and builds SQL expressions to access them."""

    def __init__(self, paths: Iterable[str]):
        self._paths = list(dict.fromkeys(paths))

    def read(
        self, responses: DataFrame, price_spec: PriceListSpec | None = None
    ) -> DataFrame:
        """Parse the responses into entries. ``is_card`` flags objects with at least one field.

        All fields are parsed in a single ``transform``: one expression per field would generate a
        method that is too large for the JVM to compile.
        """
        card_sql = json.record(
            "item", self._paths, [price_spec.path] if price_spec else []
        )
        entries = evaluate_once(explode_entries(responses), "card", card_sql)
        if price_spec:
            entries = _with_price_list(entries, price_spec)
        fields_sql = f"""transform(array({", ".join(map(self.sent, self._paths))}),
            sent -> struct({json.text("sent")} AS text, {json.present("sent")} AS present))"""
        entries = evaluate_once(entries, "readings", fields_sql)
        return entries.selectExpr("*", "card IS NOT NULL AS is_card")

    def sent(self, path: str) -> str:
        """Return SQL for the field's raw value, to pass to a numeric reader."""
        return f"card.{path}"

    def text(self, path: str) -> str:
        """Return SQL for the field's string or numeric value as text."""
        return f"get(readings, {self._paths.index(path)}).text"

    def present(self, path: str) -> str:
        """Like :meth:`text`, but the SQL yields null if the field is empty or the number 0."""
        return f"get(readings, {self._paths.index(path)}).present"


def explode_price_list(
    df: DataFrame, list_column: str, *keep_columns: str
) -> DataFrame:
    """Explode a price list into one row per struct, retaining ``keep_columns``.

    Uses ``explode_outer`` because, with ``explode``, Catalyst would build every list two more
    times to check whether it is empty.
    """
    return (
        df.select(*keep_columns, F.explode_outer(list_column).alias("price"))
        .where("price IS NOT NULL")
        .select(*keep_columns, "price.*")
    )


def _with_price_list(entries: DataFrame, spec: PriceListSpec) -> DataFrame:
    """Add the price list column, skipping non-object values. For duplicate keys, keep the last."""
    objects_sql = json.object_entries(f"card.{spec.path}", spec.normalize)
    parsed_sql = json.parse_records(
        "winners.value", (field for field, _ in spec.values.values())
    )
    values = (
        f"{read(f'sent.{field}')} AS {name}"
        for name, (field, read) in spec.values.items()
    )
    to_struct_sql = f"(key, sent) -> struct(key AS {spec.key}, {', '.join(values)})"
    return (
        entries.selectExpr("*", f"{objects_sql} AS objects")
        .selectExpr("*", f"{json.deduplicate_keys('objects')} AS winners")
        .selectExpr(
            "*",
            f"zip_with(winners.key, {parsed_sql}, {to_struct_sql}) AS {spec.column}",
        )
    )
