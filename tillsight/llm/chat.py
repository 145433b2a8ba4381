"""Chat records of any common layout as canonical turns, and turns as training text with a loss mask.

A record is a JSON object. The paths of its fields are hashed, and the hash selects one of a table of
declared mappings. Everything is built-in functions on columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.samples import unused

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: What other layouts call the canonical roles.
ROLES = {"human": "user", "gpt": "assistant"}


@dataclass(frozen=True)
class Layout:
    """Where a layout keeps its turns: in a list of objects, or in one field for each role."""

    name: str
    turns: str = ""
    role: str = ""
    text: str = ""
    fields: dict[str, str] = field(default_factory=dict)

    @property
    def path_sets(self) -> list[list[str]]:
        """The sets of field paths that tell the layout. The first turn of a list may lack a field, or there may be none."""
        if not self.turns:
            return [sorted(self.fields.values())]
        inner = [f"{self.turns}[].{self.role}", f"{self.turns}[].{self.text}"]
        return [sorted([self.turns, *own]) for own in ([], inner[:1], inner[1:], inner)]


LAYOUTS = [
    Layout("messages", turns="messages", role="role", text="content"),
    Layout("conversations", turns="conversations", role="from", text="value"),
    Layout("prompt", fields={"user": "prompt", "assistant": "completion"}),
    Layout("instruction", fields={"user": "instruction", "assistant": "output"}),
    Layout("instruction with system", fields={"system": "system", "user": "instruction", "assistant": "output"}),
]


def schema_fingerprint(record: Column, layouts: list[Layout] = LAYOUTS) -> Column:
    """Hash of the sorted field paths of a JSON record; fields that no layout names do not count."""
    lists = sorted({x.turns for x in layouts if x.turns})
    inner = lambda name: F.json_object_keys(F.get_json_object(record, f"$.{name}[0]"))
    prefixed = lambda name: F.transform(inner(name), lambda key: F.concat(F.lit(f"{name}[]."), key))
    nested = [prefixed(name) for name in lists]
    none = F.array().cast("array<string>")
    paths = F.concat(*[F.coalesce(keys, none) for keys in [F.json_object_keys(record), *nested]])
    known = F.array(*[F.lit(p) for p in sorted({p for x in layouts for paths in x.path_sets for p in paths})])
    return F.xxhash64(F.array_join(F.array_sort(F.array_intersect(paths, known)), "\n"))


def mapped_turns(read: Column, layout: Layout) -> Column:
    """The turns of a parsed record of one layout."""
    names = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    turn = lambda role, text: F.struct(F.coalesce(names[role], role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    if layout.turns:
        return F.transform(read[layout.turns], lambda t: turn(t[layout.role], t[layout.text]))
    return F.array(*[turn(F.lit(role), read[name]) for role, name in layout.fields.items()])


def canonical_turns(records: DataFrame, layouts: list[Layout] = LAYOUTS) -> DataFrame:
    """Add `layout` and `turns`, a list of (role, text), read from the JSON column `record`.

    A missing or NULL text is empty, and so is a missing role; an empty list gives no turns. A record of no
    known layout, or that is no JSON object, has NULL in both columns. Columns of these names are replaced.
    """
    spark = records.sparkSession
    lists = [f"{x.turns} array<struct<{x.role}: string, {x.text}: string>>" for x in layouts if x.turns]
    plain = [f"{name} string" for name in sorted({f for x in layouts for f in x.fields.values()})]
    prints = spark.range(1).select(*[F.array(*[F.xxhash64(F.lit("\n".join(p))) for p in x.path_sets]) for x in layouts]).first()
    code, read = unused(records, "_print"), unused(records, "_read")
    rows = records.withColumn(code, schema_fingerprint(F.col("record"), layouts))
    rows = rows.withColumn(read, F.from_json("record", ", ".join([*lists, *plain])))
    layout, turns = F.lit(None).cast("string"), F.lit(None).cast("array<struct<role: string, text: string>>")
    for x, codes in zip(layouts, prints, strict=True):
        fits = F.col(code).isin(codes) & (F.col(f"{read}.{x.turns}").isNotNull() if x.turns else F.lit(True))
        layout = F.when(fits, x.name).otherwise(layout)
        turns = F.when(fits, mapped_turns(F.col(read), x)).otherwise(turns)
    return rows.withColumns({"layout": layout, "turns": turns}).drop(code, read)


def escape(text: Column) -> Column:
    """Keep the beginning of a control string out of a text; `unescape` gives the text back."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turns(rows: DataFrame, learned: str = "assistant") -> DataFrame:
    """Add `formatted`, the training text of `turns`, and `loss_spans`, the (start, length) to learn from.

    Spans count code points from 0 and hold the texts of the role `learned` without control strings.
    NULL turns give NULL, an empty list gives an empty text.
    """
    pieces = F.transform(
        "turns",
        lambda t: F.struct(
            (t["role"] == learned).alias("learned"),
            F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)).alias("head"),
            escape(t["text"]).alias("body"),
        ),
    )
    rows = rows.withColumn("_pieces", pieces)
    length = lambda p: F.char_length(p["head"]) + F.char_length(p["body"]) + len(END)
    starts = F.aggregate(
        "_pieces", F.array(F.lit(0)), lambda found, p: F.array_append(found, F.element_at(found, -1) + length(p))
    )
    rows = rows.withColumn("_starts", starts)
    spans = F.transform(
        "_pieces",
        lambda p, k: F.struct(
            p["learned"].alias("learned"),
            (F.get(F.col("_starts"), k) + F.char_length(p["head"])).alias("start"),
            F.char_length(p["body"]).alias("length"),
        ),
    )
    spans = F.transform(F.filter(spans, lambda s: s["learned"]), lambda s: F.struct(s["start"].alias("start"), s["length"].alias("length")))
    text = F.array_join(F.transform("_pieces", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "")
    return rows.withColumns({"formatted": text, "loss_spans": spans}).drop("_pieces", "_starts")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as they were before."""
    pieces = F.slice(F.split(formatted, r"<\|turn\|>"), 2, 1 << 30)
    return F.transform(
        pieces,
        lambda p: F.struct(
            unescape(F.substring_index(p, TEXT, 1)).alias("role"),
            unescape(F.substring_index(F.substring_index(p, TEXT, -1), END, 1)).alias("text"),
        ),
    )


def read_learned(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was before formatting, with nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def chat_digests(records: DataFrame) -> DataFrame:
    """Format records, read turns and learned text back from the result, and digest them by `conv_id`."""
    rows = format_turns(canonical_turns(records)).select("conv_id", "formatted", "loss_spans")
    rows = rows.withColumns(
        {"turns": read_turns(F.col("formatted")), "learned": read_learned(F.col("formatted"), F.col("loss_spans"))}
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return rows.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        digest(lines).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        digest(F.col("learned")).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
