"""Label enrichment requests with a merchant and a category, using an enricher or a rule table."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from bankloom.functions.times import to_iso_json
from bankloom.operators.enrichers import (
    EnricherClient,
    Enricher,
    Label,
    RetryPolicy,
    Request,
    enricher_name,
    short_digest,
)
from bankloom.operators.input_size import repartition_if_needed
from bankloom.operators.lookup import lookup
from bankloom.operators.sequences import with_positions
from bankloom.operators.text_joins import containment_join
from bankloom.operators.versions import first_per_key
from bankloom.session import distribute_package

BATCH_SIZE = 100
ACCOUNT_TYPE = "credit"
REQUEST_FIELDS = (
    "id",
    "description",
    "amount",
    "iso_currency_code",
    "direction",
    "city",
    "region",
)
LABEL_COLUMNS = {
    "rule_id": "BIGINT",
    "merchant_name": "STRING",
    "category_id": "STRING",
}

# An enricher is serialized with every task, so the size of its rules is capped.
MAX_SERIALIZED_RULE_BYTES = 4 * 1024 * 1024

_RESULT_SCHEMA = pa.schema(
    {"answer": pa.string(), "error": pa.string(), "is_passing": pa.bool_()}
)


class Labeller(ABC):
    """Base class for strategies that label a DataFrame of requests."""

    @property
    @abstractmethod
    def name(self) -> str:
        """The cache key for this labeller's responses. It changes whenever the responses might."""

    def arranged(self, requests: DataFrame) -> DataFrame:
        """Apply any preparation that needs the full set of requests, before cached ones are filtered out."""
        return requests

    @abstractmethod
    def answered(self, requests: DataFrame) -> DataFrame:
        """Add the full JSON response to each prepared request as ``answer``.

        A failed request gets an ``error`` instead, with ``is_passing`` indicating whether it is transient.
        """

    def __call__(self, requests: DataFrame) -> DataFrame:
        return with_labels(self.answered(self.arranged(requests)))


def with_labels(responses: DataFrame) -> DataFrame:
    """Extract ``LABEL_COLUMNS`` from each ``answer``. Values that cannot be cast to the column type become null."""
    parsed = responses.withColumn("_parsed", F.try_parse_json("answer"))
    labels = {
        name: F.try_variant_get("_parsed", f"$.{name}", sql_type)
        for name, sql_type in LABEL_COLUMNS.items()
    }
    return parsed.withColumns(labels).drop("_parsed")


@dataclass(frozen=True)
class BatchLabeller(Labeller):
    """Calls an enricher on the executors, ``batch_size`` requests at a time. A failed batch does not stop the others.

    By default, batches follow the physical partitioning. With an ``order``, they are deterministic: consecutive
    rows in that sort order, numbered by ``batch_no``. Spark may retry a task, so the enricher must be
    idempotent.
    """

    enricher: Enricher
    batch_size: int = BATCH_SIZE
    account_type: str = ACCOUNT_TYPE
    halve_failures: bool = False
    sent_fields: tuple[str, ...] = REQUEST_FIELDS
    order: tuple[str, ...] = ()
    patience: RetryPolicy = RetryPolicy()

    @cached_property
    def name(self) -> str:
        return enricher_name(self.enricher) + (" in order" if self.order else "")

    def arranged(self, requests: DataFrame) -> DataFrame:
        if not self.order:
            return requests
        numbered = with_positions(requests, self.order, "batch_no")
        return numbered.withColumn(
            "batch_no", F.expr(f"batch_no DIV {self.batch_size}")
        )

    def answered(self, requests: DataFrame) -> DataFrame:
        distribute_package(requests.sparkSession)
        client = EnricherClient(
            self.enricher, self.account_type, self.patience, self.halve_failures
        )
        schema = StructType([*requests.schema, *from_arrow_schema(_RESULT_SCHEMA)])
        if self.order:
            return requests.groupBy("batch_no").applyInArrow(
                lambda batch: self._send(client, batch), schema
            )
        return repartition_if_needed(requests).mapInArrow(
            partial(self._send_partition, client), schema
        )

    def _send_partition(
        self, client: EnricherClient, chunks: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks:
            for start in range(0, chunk.num_rows, self.batch_size):
                yield from self._send(
                    client, pa.table(chunk.slice(start, self.batch_size))
                ).to_batches()

    def _send(self, client: EnricherClient, batch: pa.Table) -> pa.Table:
        results = pa.array(
            client.outcomes(batch.select(self.sent_fields).to_pylist()),
            pa.struct(_RESULT_SCHEMA),
        )
        return pa.table(
            [*batch.columns, *results.flatten()],
            [*batch.column_names, *_RESULT_SCHEMA.names],
        )


@dataclass(frozen=True)
class ContextLabeller(Labeller):
    """Left joins requests to the stored ``context`` on description, and sends the context columns with each request."""

    context: DataFrame
    batches: BatchLabeller

    @cached_property
    def name(self) -> str:
        return f"{self.batches.name} given {content_digest(self.context)}"

    def answered(self, requests: DataFrame) -> DataFrame:
        responses = self.batches.answered(
            lookup(requests, self.context, ["description"], "left")
        )
        return responses.drop(*self.context.drop("description").columns)


@dataclass(frozen=True)
class ByJoin(Labeller):
    """Labels requests by joining to a rule table of any size.

    The labels are the same as with ``build_rule_enricher``. Each distinct description is matched once.
    """

    rules: DataFrame

    @cached_property
    def name(self) -> str:
        return f"rules-{content_digest(_prepare_rules(self.rules))}"

    def answered(self, requests: DataFrame) -> DataFrame:
        keyed = requests.withColumn("_text", F.lower("description"))
        matches = find_rule_matches(
            keyed.select("_text").distinct(), "_text", self.rules
        )
        best_matches = first_per_key(matches, ["_text"], ["precedence"]).select(
            "_text", *Label._fields
        )
        responses = lookup(keyed, best_matches, ["_text"], "left").withColumn(
            "answer", to_iso_json(F.struct(*Label._fields))
        )
        return responses.drop(*best_matches.columns).selectExpr(
            "*", "string(NULL) AS error", "boolean(NULL) AS is_passing"
        )


class RuleEnricher:
    """An enricher that matches all patterns in one pass over a description and applies the top-ranked matching rule."""

    def __init__(self, name: str, ranked_rules: Sequence[tuple[str, Label]]):
        self.name = name
        self._labels = [*(label for _, label in ranked_rules), Label()]
        self._patterns = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for rank, (pattern, _) in enumerate(ranked_rules):
            if pattern.lower() not in self._patterns:
                self._patterns.add_word(pattern.lower(), rank)
        self._patterns.make_automaton()

    def __call__(self, requests: list[Request], account_type: str) -> list[Label]:
        return [self._label(request["description"]) for request in requests]

    def _label(self, description: str) -> Label:
        matches = (
            self._patterns.iter(description.lower()) if len(self._patterns) else ()
        )
        return self._labels[min((rank for _, rank in matches), default=-1)]


def _prepare_rules(rules: DataFrame) -> DataFrame:
    """Drop empty patterns, lowercase the rest, and add the ``precedence`` sort key.

    Rules rank by lowest priority value (nulls last), then longest pattern, then lowest id.
    """
    return rules.where("pattern != ''").selectExpr(
        *Label._fields,
        "lower(pattern) AS pattern",
        "struct(priority IS NULL, priority, -length(pattern), rule_id) AS precedence",
    )


def find_rule_matches(texts: DataFrame, text_col: str, rules: DataFrame) -> DataFrame:
    """Join each lowercased ``text_col`` value to every rule whose pattern it contains. Lowest ``precedence`` ranks first."""
    return containment_join(texts, text_col, _prepare_rules(rules), "pattern")


def build_rule_enricher(
    rules: DataFrame, max_bytes: int = MAX_SERIALIZED_RULE_BYTES
) -> RuleEnricher:
    """Build an enricher from a rule table, named after its content digest.

    Raises ``ValueError`` if the rules are too large to serialize with each task.
    """
    prepared_rules = _prepare_rules(rules)
    n_bytes, digest = _size_and_digest(prepared_rules)
    if n_bytes > max_bytes:
        raise ValueError(
            f"{n_bytes} bytes of rules are too many for an enricher. Use ByJoin, or join_rules in a plan."
        )
    ranked_rules = sorted(
        prepared_rules.select("precedence", "pattern", *Label._fields).collect()
    )
    return RuleEnricher(
        f"rules-{digest}",
        [(pattern, Label(*label)) for _, pattern, *label in ranked_rules],
    )


def content_digest(df: DataFrame) -> str:
    """Return a short digest of the DataFrame's contents, independent of row order."""
    return _size_and_digest(df)[1]


def _size_and_digest(df: DataFrame) -> tuple[int, str]:
    lines = df.selectExpr("to_json(struct(*)) AS line")
    n_bytes, checksum = lines.selectExpr(
        "sum(octet_length(line))", "sum(CAST(xxhash64(line) AS DECIMAL(38)))"
    ).first()
    return n_bytes or 0, short_digest(f"{n_bytes} {checksum}".encode())
