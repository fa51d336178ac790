"""Format canonical turns as ChatML training text with a loss mask, and parse that text back into turns.

Each turn is serialized as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. Every ``<|`` in the
text is escaped by inserting a backslash between the two characters, in addition to any already there. This prevents
text from being parsed as a delimiter, and removing one backslash reverses it. Roles are URL-encoded, which leaves
standard role names unchanged.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote_plus

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    floor,
    isnull,
    length,
    lit,
    regexp_replace,
    sort_array,
    struct,
    transform,
    url_encode,
    when,
)

from tallyflow.llm.batches import map_rows
from tallyflow.llm.columns import or_empty
from tallyflow.operators.ordered import ordered_window, running_sum

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_TURN = re.compile(
    f"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}", re.DOTALL
)
_ESCAPED = re.compile(r"<\\(\\*\|)")
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def format_conversations(
    turns_df: DataFrame, trained_role: str = "assistant", part_chars: int = 2**20
) -> DataFrame:
    """Return each conversation's ``formatted`` text and the ``loss_spans`` covering the text of ``trained_role``.

    ``turns_df`` is the output of ``canonical_turns``. Spans are zero-based ``[start, end)`` ranges in code points.
    Long conversations are split into rows ordered by ``part``, each exceeding ``part_chars`` by at most one turn.

    Turns are sorted by ``turn`` (nulls last), then by step, role and text to break ties deterministically. Duplicate
    rows are preserved. A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Text is never truncated, other columns are ignored, and empty input produces no rows.
    """
    header = concat(lit(TURN_START), url_encode("role"), lit("\n"))
    formatted_turn = concat(
        header, regexp_replace("text", r"<(\\*\|)", r"<\\$1"), lit(TURN_END)
    )
    non_null_cols = [or_empty(name).alias(name) for name in ("role", "text")]
    offsets_df = ordered_window(
        turns_df.select(
            "conv_id",
            isnull("turn").alias("unnumbered"),
            "turn",
            "step",
            *non_null_cols,
        ),
        ["conv_id"],
        ["unnumbered", "turn", "step", "role", "text"],
        end=running_sum(length(formatted_turn)),
    ).withColumn("written", formatted_turn)

    start = col("end") - length("written")
    span = struct(
        (start + length(header)).alias("start"),
        (col("end") - len(TURN_END)).alias("end"),
    )
    parts = offsets_df.groupBy("conv_id", floor(start / part_chars).alias("part")).agg(
        F.min(start).alias("offset"),
        sort_array(collect_list(struct("end", "written"))).alias("turns"),
        sort_array(collect_list(when(col("role") == trained_role, span))).alias(
            "spans"
        ),
    )
    relative_spans = transform(
        "spans",
        lambda s: struct(
            *[(s[bound] - col("offset")).alias(bound) for bound in ("start", "end")]
        ),
    )
    formatted = concat_ws("", "turns.written")
    return parts.select(
        "conv_id",
        "part",
        formatted.alias("formatted"),
        relative_spans.alias("loss_spans"),
    )


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse formatted text into its original ``(role, text)`` pairs."""
    return [
        (unquote_plus(role), unescape(text)) for role, text in _TURN.findall(formatted)
    ]


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1", text)


def digest_conversations(parts: DataFrame) -> DataFrame:
    """Aggregate the output of ``format_conversations`` into one row of counts and checksums per conversation.

    ``turns_sha256`` hashes each turn's role and text, both newline-terminated. ``loss_chars`` and ``loss_sha256`` cover
    the unescaped text in the loss spans. Partial checksums cannot be merged, so a single task processes all parts of
    a conversation, holding only one part in memory at a time.
    """
    sorted_df = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    schema = (
        f"conv_id {parts.schema['conv_id'].dataType.simpleString()}, {_DIGEST_SCHEMA}"
    )
    return map_rows(
        sorted_df.select("conv_id", "formatted", "loss_spans"), _compute_digests, schema
    )


def _compute_digests(parts: Iterable[tuple]) -> Iterator[tuple]:
    for conv_id, conv_parts in groupby(parts, key=itemgetter(0)):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for _, formatted, spans in conv_parts:
            turns = parse_turns(formatted)
            loss_text = "".join(
                unescape(formatted[span["start"] : span["end"]]) for span in spans
            )
            turns_hash.update(
                "".join(f"{role}\n{text}\n" for role, text in turns).encode()
            )
            loss_hash.update(loss_text.encode())
            n_turns += len(turns)
            loss_chars += len(loss_text)
            formatted_chars += len(formatted)
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars
