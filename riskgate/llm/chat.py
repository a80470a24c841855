"""Format multimodal conversations as training text with a loss mask.

Each turn is rendered as ``<turn role="user">...</turn>`` followed by a newline. Text parts are
escaped, so ``<`` always starts a tag. Non-text parts are replaced by a placeholder such as
``<image/>`` and recorded with their URI and the number of tokens the model expands them to.
"""

import hashlib
import re
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskgate.functions.numbers import finite
from riskgate.llm.texts import chunk_batches, word_count
from riskgate.operators.running import with_running_aggregates, sum_before

PART_FIELDS = {
    "kind": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
# Order matters: escaping applies these in sequence, and unescaping in reverse.
TEXT_ESCAPES = (("&", "&amp;"), ("<", "&lt;"))
ROLE_ESCAPES = (*TEXT_ESCAPES, ('"', "&quot;"))
TURN_END = "</turn>\n"
TURN_PATTERN = re.compile(r'<turn role="([^"]*)">(.*?)</turn>\n', re.DOTALL)
DIGEST_SCHEMA = (
    "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long,"
    " n_tokens long, n_attachments long"
)


def content_part(kind: str, **fields: Column) -> Column:
    """Build a ``text``, ``image``, ``audio`` or ``document`` part; unset ``PART_FIELDS`` are null."""
    values = {"kind": F.lit(kind), **fields}
    return F.struct(
        *(
            values.get(name, F.lit(None)).cast(dtype).alias(name)
            for name, dtype in PART_FIELDS.items()
        )
    )


class PartVisitor(ABC):
    """Visitor that maps a content part to a column, with one method per part kind."""

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's kind. A null or unknown kind is treated as text."""
        kind = part["kind"]
        return (
            F.when(kind == "image", self.image(part))
            .when(kind == "audio", self.audio(part))
            .when(kind == "document", self.document(part))
            .otherwise(self.text(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column:
        """Visit a part with a ``text`` field."""

    @abstractmethod
    def image(self, part: Column) -> Column:
        """Visit a part with a ``uri``, and a ``width`` and ``height`` in pixels."""

    @abstractmethod
    def audio(self, part: Column) -> Column:
        """Visit a part with a ``uri`` and a duration in ``seconds``."""

    @abstractmethod
    def document(self, part: Column) -> Column:
        """Visit a part with a ``uri`` and a number of ``pages``."""


@dataclass(frozen=True)
class PartFlattener(PartVisitor):
    """Flatten a part to a struct of ``kind``, ``rendered`` text, ``uri`` and expanded ``tokens``.

    Images cost one token per square patch, audio a fixed number per second, and documents a fixed
    number per page. A missing or non-positive size counts as one patch, token or page.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256
    count_text_tokens: Callable[[Column], Column] = word_count

    def text(self, part: Column) -> Column:
        text = F.coalesce(part["text"], F.lit(""))
        null_uri = F.lit(None).cast("string")
        return _flattened_part(
            "text", _escape(text, TEXT_ESCAPES), null_uri, self.count_text_tokens(text)
        )

    def image(self, part: Column) -> Column:
        patch_cols, patch_rows = (
            _ceil_at_least_one(part[dim] / self.patch_pixels)
            for dim in ("width", "height")
        )
        return _flattened_part(
            "image", F.lit("<image/>"), part["uri"], patch_cols * patch_rows
        )

    def audio(self, part: Column) -> Column:
        tokens = _ceil_at_least_one(part["seconds"] * self.tokens_per_second)
        return _flattened_part("audio", F.lit("<audio/>"), part["uri"], tokens)

    def document(self, part: Column) -> Column:
        tokens = _ceil_at_least_one(part["pages"]) * self.tokens_per_page
        return _flattened_part("document", F.lit("<document/>"), part["uri"], tokens)


def with_text_parts(turns_df: DataFrame) -> DataFrame:
    """Wrap the ``text`` column in the ``parts`` array that ``format_conversations`` expects."""
    return turns_df.withColumn(
        "parts", F.array(content_part("text", text=F.col("text")))
    )


def format_conversations(
    turns_df: DataFrame,
    visitor: PartVisitor = PartFlattener(),
    trained_role: str = "assistant",
    segment_chars: int = 2**18,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts``; other columns are ignored.

    Returns one row per conversation. Conversations longer than ``segment_chars`` are split at turn
    boundaries into rows ordered by ``segment``, so no task has to collect the whole conversation.
    Each row has the ``formatted`` text, ``n_tokens`` (attachments expanded, one token per turn
    tag), ``loss_spans`` covering the text parts of ``trained_role``, and the ordered
    ``attachments``. Their ``start`` and ``end`` are 0-based code point offsets into the row's text.

    Turns are sorted by ``turn`` (nulls last), then role, then content, and are not deduplicated.
    A null role, text or parts array is treated as empty, and rows with a null ``conv_id`` form one
    conversation. A turn is never split, regardless of length. Empty input produces no rows.
    """
    rendered_df = _render_turns(turns_df, visitor, trained_role)
    order_cols = ["unnumbered", "turn", "role", "body"]
    # These prefixes are only used for partitioning; sorting uses the full strings.
    key_prefixes_df = turns_df.select(
        *_turn_order(),
        *(
            F.substring(F.coalesce(value, F.lit("")), 1, 16).alias(name)
            for name, value in {
                "role": F.col("role"),
                "body": F.get("parts", 0)["text"],
            }.items()
        ),
    )
    offsets_df = with_running_aggregates(
        rendered_df,
        ["conv_id"],
        order_cols,
        {"offset": sum_before("chars")},
        key_prefixes_df,
    )
    text = F.concat("opening", "body", F.lit(TURN_END)).alias("text")
    segments_df = offsets_df.groupBy(
        "conv_id", F.floor(F.col("offset") / segment_chars).alias("segment")
    ).agg(
        F.sort_array(F.collect_list(F.struct("offset", text, "marks"))).alias("turns")
    )

    def to_segment_spans(turn: Column) -> Column:
        offset = turn["offset"] - F.col("turns")[0]["offset"]
        return F.transform(turn["marks"], lambda span: _shift_span(span, offset))

    spans = F.col("marks")
    loss_spans = F.filter(
        spans, lambda span: span["trained"] & (span["end"] > span["start"])
    )
    attachments = F.filter(spans, lambda span: span["kind"] != "text")
    return segments_df.withColumn(
        "marks", F.flatten(F.transform("turns", to_segment_spans))
    ).select(
        "conv_id",
        "segment",
        F.array_join("turns.text", "").alias("formatted"),
        (_array_sum(spans["tokens"]) + 2 * F.size("turns")).alias("n_tokens"),
        F.transform(
            loss_spans, lambda span: _select_struct_fields(span, "start", "end")
        ).alias("loss_spans"),
        F.transform(attachments, lambda span: span.dropFields("trained")).alias(
            "attachments"
        ),
    )


def parse_turns(formatted_text: str) -> list[tuple[str, str]]:
    """Parse formatted text into (role, content) pairs, leaving placeholders unchanged."""
    return [
        (_unescape(role, ROLE_ESCAPES), _unescape(body, TEXT_ESCAPES))
        for role, body in TURN_PATTERN.findall(formatted_text)
    ]


def compute_conversation_digests(formatted_df: DataFrame) -> DataFrame:
    """Compute one ``DIGEST_SCHEMA`` row per conversation from only its formatted text and loss mask.

    ``turns_sha256`` hashes each turn's role and content, each followed by a newline, and
    ``loss_sha256`` hashes the unescaped text in the loss spans. Comparing them with the source
    verifies that formatting is lossless. SHA-256 is sequential, so segments are streamed in order.
    """
    schema = StructType(
        [formatted_df.schema["conv_id"], *StructType.fromDDL(DIGEST_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = (
            segment for chunk in chunk_batches(batches) for segment in chunk.to_pylist()
        )
        rows = (
            {"conv_id": conv_id, **_compute_digest(conv_segments)}
            for conv_id, conv_segments in groupby(segments, itemgetter("conv_id"))
        )
        return (
            pa.RecordBatch.from_pylist(batch, arrow_schema)
            for batch in batched(rows, 4096)
        )

    input_cols = [
        "conv_id",
        "n_tokens",
        F.size("attachments").alias("n_attachments"),
        "loss_spans",
    ]
    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return sorted_df.select(*input_cols, "formatted").mapInArrow(
        digest_partition, schema
    )


def _turn_order() -> list[Column]:
    turn = F.coalesce("turn", F.lit(0)).alias("turn")
    return [F.col("conv_id"), F.isnull("turn").alias("unnumbered"), turn]


def _render_turns(
    turns_df: DataFrame, visitor: PartVisitor, trained_role: str
) -> DataFrame:
    """Compute each turn's ``opening`` tag, ``body``, length (``chars``) and part spans (``marks``)."""
    role = F.coalesce("role", F.lit(""))
    parts = F.col("pieces")
    lengths = F.col("lengths")

    def build_span(part: Column, index: Column) -> Column:
        start = F.length("opening") + _array_sum(F.slice(lengths, 1, index))
        is_trained = (part["kind"] == "text") & (F.col("role") == trained_role)
        return F.struct(
            *(part[name].alias(name) for name in ("kind", "uri", "tokens")),
            start.alias("start"),
            (start + F.get(lengths, index)).alias("end"),
            is_trained.alias("trained"),
        )

    flattened_df = turns_df.select(
        *_turn_order(),
        role.alias("role"),
        F.concat(F.lit('<turn role="'), _escape(role, ROLE_ESCAPES), F.lit('">')).alias(
            "opening"
        ),
        F.transform(F.coalesce("parts", F.array()), visitor.visit).alias("pieces"),
    )
    return flattened_df.withColumn(
        "lengths", F.transform(parts["rendered"], F.length)
    ).withColumns(
        {
            "body": F.array_join(parts["rendered"], ""),
            "chars": F.length("opening") + _array_sum(lengths) + len(TURN_END),
            "marks": F.transform(parts, build_span),
        }
    )


def _flattened_part(kind: str, rendered: Column, uri: Column, tokens: Column) -> Column:
    fields = {
        "kind": F.lit(kind),
        "rendered": rendered,
        "uri": uri,
        "tokens": tokens.cast("long"),
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _select_struct_fields(struct: Column, *names: str) -> Column:
    return F.struct(*(struct[name].alias(name) for name in names))


def _shift_span(span: Column, offset: Column) -> Column:
    return span.withField("start", span["start"] + offset).withField(
        "end", span["end"] + offset
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _ceil_at_least_one(value: Column) -> Column:
    return F.greatest(F.ceil(finite(value.cast("double"))), F.lit(1))


def _escape(text: Column, escapes: Iterable[tuple[str, str]]) -> Column:
    for char, entity in escapes:
        text = F.replace(text, F.lit(char), F.lit(entity))
    return text


def _unescape(text: str, escapes: tuple[tuple[str, str], ...]) -> str:
    for char, entity in reversed(escapes):
        text = text.replace(entity, char)
    return text


def _compute_digest(segments: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = Counter(loss_chars=0)
    for segment in segments:
        text = segment["formatted"]
        for role, content in parse_turns(text):
            turns_hash.update(f"{role}\n{content}\n".encode())
            totals["n_turns"] += 1
        for span in segment["loss_spans"]:
            loss_text = _unescape(text[span["start"] : span["end"]], TEXT_ESCAPES)
            loss_hash.update(loss_text.encode())
            totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(text)
        totals.update({name: segment[name] for name in ("n_tokens", "n_attachments")})
    return {
        **totals,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
