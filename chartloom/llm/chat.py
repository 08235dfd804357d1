"""Chat logs folded into final messages and rendered as training text.

A conversation is a log of events (conv_id, seq, kind, turn, role, text):

- `message` opens a turn with its role and first text,
- `delta` appends streamed text to its turn,
- `edit` replaces the turn's text, and `regenerate` starts it again.

Events are gathered by turn, sorted by seq and folded from the last event that
replaced the text; later turns stay as logged.  Each final message renders as

    <|im_start|>role\\n text <|im_end|>\\n

Every `<|` inside a role or text gets a backslash after the `<` (and one more if
it has some already), so it can't be read as a mark and unescapes exactly.

Everything is DataFrame functions.  Null texts and roles count as empty, null
conversation ids are one conversation, null turns come last."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
_NEWLINE = "<|nl|>"  # a line break inside a role


def escape(text: Column) -> Column:
    """The text with no `<|` left in it."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def events_from_turns(turns: DataFrame) -> DataFrame:
    """A table of finished turns (conv_id, turn, role, text) as a log with one
    `message` event per row.  Rows with an equal turn stay separate messages,
    ordered by role and text."""
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    number = F.row_number().over(order).cast("long")
    return turns.select("conv_id", "turn", "role", "text").select(
        "conv_id", number.alias("seq"), F.lit("message").alias("kind"), number.alias("turn"), "role", "text"
    )


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, turn, role, text) of a log.

    Events with equal seq fold in the order message, regenerate, edit, delta,
    then by text.  A turn without a `message` event has an empty role."""
    rank = F.when(F.col("kind") == "message", 0).when(F.col("kind") == "regenerate", 1).when(F.col("kind") == "edit", 2).otherwise(3)
    event = F.struct(F.col("seq"), rank.alias("rank"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce("role", F.lit("")).alias("role"))
    log = events.groupBy("conv_id", "turn").agg(F.array_sort(F.collect_list(event)).alias("log"))
    resets = F.transform("log", lambda e, i: F.when(e["rank"] < 3, i + 1).otherwise(1))
    last = F.array_max(resets)
    opened = F.filter("log", lambda e: e["rank"] == 0)
    return log.select(
        "conv_id",
        "turn",
        F.coalesce(F.get(opened, F.size(opened) - 1)["role"], F.lit("")).alias("role"),
        F.array_join(F.transform(F.filter("log", lambda _, i: i + 1 >= last), lambda e: e["text"]), "").alias("text"),
    )


def render(messages: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, and loss_spans, the byte
    ranges (start, length) of the UTF-8 text that training learns from."""
    head = F.concat(F.lit(START), F.replace(escape(F.col("role")), F.lit("\n"), F.lit(_NEWLINE)), F.lit("\n"))
    pieces = messages.select("conv_id", "turn", (F.col("role") == learn_role).alias("learn"), head.alias("head"), escape(F.col("text")).alias("body"))
    piece = F.concat("head", "body", F.lit(END + "\n"))
    before = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.octet_length(piece)).over(before), F.lit(0)) + F.octet_length("head")
    placed = pieces.select("conv_id", F.struct("turn", piece.alias("piece"), "learn", start.alias("start"), F.octet_length("body").alias("length")).alias("m"))
    whole = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list("m")).alias("ms"))
    learned = F.filter("ms", lambda m: m["learn"])
    return whole.select(
        "conv_id",
        F.array_join(F.transform("ms", lambda m: m["piece"]), "").alias("formatted"),
        F.transform(learned, lambda m: F.struct(m["start"].cast("int").alias("start"), m["length"].alias("length"))).alias("loss_spans"),
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """Finished turns as training text: conv_id, formatted, loss_spans."""
    return render(fold_events(events_from_turns(turns)))


def parse(formatted: Column) -> Column:
    """The (role, text) turns of a rendered conversation."""
    pieces = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda _, i: i > 0)

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        body = F.regexp_extract(piece, r"(?s)^[^\n]*\n(.*)<\|im_end\|>\n$", 1)
        return F.struct(unescape(F.replace(role, F.lit(_NEWLINE), F.lit("\n"))).alias("role"), unescape(body).alias("text"))

    return F.transform(pieces, turn)


def read_back(conversations: DataFrame) -> DataFrame:
    """What a reader gets from the rendered text: the number and digest of its
    turns, and length and digest of all text under the loss spans."""
    utf8 = F.encode("formatted", "UTF-8")

    def learned(span: Column) -> Column:
        return unescape(F.decode(F.substring(F.col("utf8"), span["start"] + 1, span["length"]), "UTF-8"))

    read = conversations.select("conv_id", "formatted", utf8.alias("utf8"), parse(F.col("formatted")).alias("turns"), "loss_spans")
    read = read.withColumn("learned", F.array_join(F.transform("loss_spans", learned), ""))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
