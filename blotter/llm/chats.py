"""Training texts from conversations: windows of whole turns that fit a token budget.

Every window begins with the conversation's system turn, repeats a little of
what was said before, and goes on with new turns.  A model is trained on each
assistant turn once, in the window where it is new.  Only DataFrame functions
are used, so nothing runs in Python workers.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.tables import named

# What stands before and after a turn's text, by role; the last entry is for any other role.
TEMPLATE = {
    "system": ("<<SYS>> ", " <</SYS>>\n"),
    "user": ("[INST] ", " [/INST]\n"),
    "assistant": ("<s> ", " </s>\n"),
    "": ("[NOTE] ", " [/NOTE]\n"),
}
BLOCK_HISTORY = 8
TOKEN = r"\p{L}+|\p{N}+|[^\s\p{L}\p{N}]"


@dataclass(frozen=True)
class ChatFormat:
    """How conversations are cut and marked.

    ``budget`` is the number of tokens in a window and ``history`` how many of them may repeat earlier turns.
    Conversations of more than ``block`` turns are cut there for good, so that one of any length is spread over many tasks.
    """

    budget: int = 2048
    history: int = 256
    block: int = 4096
    template: dict[str, tuple[str, str]] = field(default_factory=lambda: dict(TEMPLATE))

    def _control(self) -> str:
        """A pattern for control strings with any number of backslashes after their first sign, in three groups."""
        marks = sorted({mark.strip() for pair in self.template.values() for mark in pair}, key=len, reverse=True)
        firsts = "".join(sorted({re.escape(m[0]) for m in marks}))
        return rf"([{firsts}])(\\*)(" + "|".join(re.escape(m[1:]) for m in marks) + ")"

    def escape(self, text: Column) -> Column:
        """``text`` with one more backslash inside every control string, so that none is left."""
        return F.regexp_replace(text, self._control(), r"$1\\$2$3")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._control().replace(r"(\\*)", r"\\(\\*)", 1), "$1$2$3")

    def mark(self, role: Column, which: int) -> Column:
        found = F.lit(self.template[""][which])
        for name, pair in self.template.items():
            found = F.when(role == name, pair[which]).otherwise(found)
        return found


def count_tokens(text: Column) -> Column:
    """An estimate of a text's tokens: its runs of letters, runs of digits and other visible signs."""
    return F.regexp_count(text, F.lit(TOKEN))


def format_conversations(
    turns: DataFrame,
    how: ChatFormat = ChatFormat(),
    tokens: str | None = None,
    together: bool = False,
) -> DataFrame:
    """Formatted windows of conversations, from columns ``conv_id``, ``turn``, ``role`` and ``text``.

    Prefix sums of the turns' tokens cut a conversation into equal cells; the turns inside a cell make a window, and a turn
    that crosses into the next cell joins them if they still fit the budget, or else gets a window of its own.  So a window
    goes over the budget only for a single turn that is too long by itself.  A first turn of role system is repeated in
    every window, unless it takes more than half of the budget.

    Rows are ordered by turn, then role and text, and repeated rows count as turns.  A null text is empty, rows without
    ``conv_id`` are one conversation, and other columns are ignored.  ``tokens`` names a column with exact token counts;
    without it they are estimated.  With ``together``, all windows of a conversation are made in one partition, for callers
    that go on to group them by ``conv_id``.

    Returns ``conv_id``, ``block`` and ``position``, which order the windows of a conversation, ``n_tokens``, ``text``
    and ``turns``: for each turn its ``role``, the characters ``first`` up to ``after`` of its escaped text (from 0),
    whether it is ``repeated`` and whether it is ``trained`` on.
    """
    # Marks count as one token, so that no number of empty turns fits one window.
    plain = turns.select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn"),
        "role",
        F.coalesce("text", F.lit("")).alias("text"),
        (F.lit(1) + (F.coalesce(named(tokens).cast("long"), F.lit(0)) if tokens else count_tokens(F.coalesce("text", F.lit(""))))).alias("tokens"),
    ).withColumn("text", how.escape(F.col("text")))
    block = F.floor(F.col("turn") / how.block)

    # The last turns of a block are history in the next one, and the system turn is in all later ones.
    late = F.col("turn") >= (block + 1) * how.block - BLOCK_HISTORY
    spread = plain.withColumn("into", F.explode(F.when(late, F.array(block, block + 1)).otherwise(F.array(block))))
    rows = spread.select("conv_id", F.col("into").alias("block"), (F.col("into") == block).alias("new"), "turn", "role", "text", "tokens")
    later = plain.select("conv_id", block.alias("block")).where("block != 0").distinct()
    opening = plain.groupBy(F.col("conv_id").alias("id")).agg(F.min(F.struct("turn", "role", "text", "tokens")).alias("first"))
    copies = later.join(opening, F.col("conv_id").eqNullSafe(F.col("id"))).where(
        (F.col("first.role") == "system") & (F.col("first.tokens") <= how.budget // 2) & (F.col("block") > F.floor(F.col("first.turn") / how.block))
    )
    rows = rows.union(copies.select("conv_id", "block", F.lit(False), F.lit(None).cast("long"), "first.role", "first.text", "first.tokens"))
    if together:
        rows = rows.repartition("conv_id")

    part = Window.partitionBy("conv_id", "block")
    order = part.orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    before, behind = how.mark(F.col("role"), 0), how.mark(F.col("role"), 1)
    system = (F.row_number().over(order) == 1) & (F.col("role") == "system") & (F.col("tokens") <= how.budget // 2)
    rows = rows.select(
        "conv_id", "block", "turn", "role", "text", "new", "tokens",
        F.char_length("text").alias("length"),
        F.concat(before, "text", behind).alias("shown"),
        F.char_length(before).alias("skip"),
        (F.coalesce(system, F.lit(False)) & (F.col("new") | F.col("turn").isNull())).alias("head"),
        F.sum("tokens").over(so_far).alias("end"),
        F.sum(F.char_length(before) + F.char_length("text") + F.char_length(behind)).over(so_far).alias("chars"),
    ).drop("text")
    rows = rows.withColumns({
        "start": F.col("end") - F.col("tokens"),
        "total": F.sum("tokens").over(part),
        "room": how.budget - how.history - F.coalesce(F.max(F.when(F.col("head"), F.col("tokens"))).over(part), F.lit(0)),
    })
    # Cells leave a quarter of the room free, so that a last turn of up to that size always joins them.
    rows = rows.withColumn("stride", F.ceil(F.col("room") * 0.75)).withColumn("cell", F.floor(F.col("start") / F.col("stride")))
    crosses = F.floor((F.col("end") - 1) / F.col("stride")) > F.col("cell")
    opens = F.min(F.when(F.col("new") & ~crosses, F.col("start"))).over(Window.partitionBy("conv_id", "block", "cell"))
    rows = rows.withColumn("alone", crosses & F.coalesce(F.col("end") - opens > F.col("room"), F.lit(True)))

    # Each turn goes to its own cell and to those where it may be history; a cell's turns are bounded by the budget.
    last = F.floor((F.col("total") - 1) / F.col("stride"))
    reach = F.least(last, F.floor((F.col("start") + how.history) / F.col("stride")))
    cells = F.sequence("cell", F.when(F.col("head"), last).otherwise(reach))
    new = (F.col("new") & (F.col("cell") == F.col("into"))).alias("new")
    item = F.struct("start", "end", "chars", "role", "shown", "skip", "length", "tokens", "head", "alone", new)
    grouped = (
        rows.withColumn("into", F.explode(cells))
        .groupBy("conv_id", "block", "into")
        .agg(F.sort_array(F.collect_list(item)).alias("items"))
    )
    news = F.array(F.filter("items", lambda t: t["new"] & ~t["alone"]), F.filter("items", lambda t: t["new"] & t["alone"]))
    spans = grouped.select("conv_id", "block", "items", F.explode(news).alias("news")).where(F.size("news") > 0)
    spans = spans.withColumn("position", F.col("news")[0]["start"])
    spans = spans.withColumns({
        "past": F.filter("items", lambda t: ~t["head"] & (t["end"] <= F.col("position")) & (t["start"] >= F.col("position") - how.history)),
        "system": F.filter("items", lambda t: t["head"] & (~t["new"] | (F.col("position") > t["start"]))),
    })

    def places(turns: Column, base: Column, repeated: bool) -> Column:
        def place(t: Column) -> Column:
            first = (base + t["chars"] - F.char_length(t["shown"]) + t["skip"]).cast("int")
            trained = F.lit(False) if repeated else F.coalesce(t["role"] == "assistant", F.lit(False))
            return F.struct(t["role"].alias("role"), first.alias("first"), (first + t["length"]).alias("after"),
                            F.lit(repeated).alias("repeated"), trained.alias("trained"))

        return F.transform(turns, place)

    run = F.concat("past", "news")
    led = F.coalesce(F.char_length(F.get("system", F.lit(0))["shown"]), F.lit(0))
    base = led - (run[0]["chars"] - F.char_length(run[0]["shown"]))
    own = F.coalesce(F.char_length(F.get("system", F.lit(0))["shown"]) - F.get("system", F.lit(0))["chars"], F.lit(0))
    everything = F.concat("system", "past", "news")
    return spans.select(
        "conv_id",
        "block",
        "position",
        F.aggregate(everything, F.lit(0).cast("long"), lambda n, t: n + t["tokens"]).alias("n_tokens"),
        F.array_join(F.transform(everything, lambda t: t["shown"]), "").alias("text"),
        F.concat(places(F.col("system"), own, True), places(F.col("past"), base, True), places(F.col("news"), base, False)).alias("turns"),
    )


def read_conversations(windows: DataFrame, how: ChatFormat = ChatFormat()) -> DataFrame:
    """What formatted windows hold, one row for each conversation: ``turns`` (role and text, in order), ``trained`` texts and ``formatted_chars``.

    Every turn is taken from the window where it is new, by its place in the window's text.
    """
    def texts(w: Column, wanted) -> Column:
        return F.transform(
            F.filter(w["turns"], wanted),
            lambda t: F.struct(t["role"].alias("role"), how.unescape(F.substring(w["text"], t["first"] + 1, t["after"] - t["first"])).alias("text")),
        )

    ordered = F.sort_array(F.collect_list(F.struct("block", "position", "text", "turns")))
    return windows.groupBy("conv_id").agg(ordered.alias("w"), F.sum(F.char_length("text")).alias("formatted_chars")).select(
        "conv_id",
        F.flatten(F.transform("w", lambda w: texts(w, lambda t: ~t["repeated"]))).alias("turns"),
        F.transform(F.flatten(F.transform("w", lambda w: texts(w, lambda t: t["trained"]))), lambda t: t["text"]).alias("trained"),
        "formatted_chars",
    )


def conversation_digests(turns: DataFrame, how: ChatFormat = ChatFormat()) -> DataFrame:
    """Formats conversations, reads them back from the windows and returns counts and hashes to compare with the source.

    ``turns_sha256`` hashes role, line break, text and line break of every turn, ``loss_sha256`` all text that is trained on.
    """
    read = read_conversations(format_conversations(turns, how, together=True), how)
    said = F.transform("turns", lambda t: F.concat(F.coalesce(t["role"], F.lit("")), F.lit("\n"), t["text"], F.lit("\n")))
    learnt = F.array_join("trained", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.char_length(learnt).cast("long").alias("loss_chars"),
        F.sha2(learnt, 256).alias("loss_sha256"),
        "formatted_chars",
    )
