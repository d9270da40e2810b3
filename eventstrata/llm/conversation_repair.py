"""Repair the order of speakers in conversations with the fewest edits.

A sound conversation is empty, or has turns of a user and an assistant in turn, with one system
turn in front at most. Turns may be kept, given to another speaker, deleted or inserted, each at a
price (``PRICES``). A turn that is blank or repeats an earlier one must go; one that breaks off in
the middle of a sentence costs extra if it stays.

The cheapest repair is found by parsing spans of turns from short to long, by a weighted grammar in
Chomsky normal form. Its symbols are written ``(p, q)``: a span that leads from speaker p to speaker
q, at the least cost, with the edits that do so. Every rule joins two neighbouring spans, ``(p, q)``
to ``(p, r) (r, q)``, and inserted turns are part of every symbol. Any place to split a span gives the
same result, so spans are only joined in pairs, then pairs of pairs, and so on: the work grows with
the number of turns. Spans of a long conversation are parsed by many tasks and joined last.

Edits are written as letters in order of the turns: K keep, R give to another speaker, D delete,
I insert. Of equally cheap repairs, the one whose letters come first in ASCII order is taken. Equal
cost means that no other such row of letters continues it, so the choice can be made span by span.

Defined results: a null role or text counts as empty. An empty role, or one of another speaker,
cannot be kept. Turns are ordered by number, null first, then by role and text; rows that repeat are
turns that repeat. Rows without a conversation id form one conversation. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventstrata.llm.columns import pick

PRICES = {"keep": 0, "rerole": 1, "delete": 2, "insert": 5, "keep_truncated": 5}
SPEAKERS = {"s": "system", "u": "user", "a": "assistant"}
# Who may speak after whom; '' is the start. A conversation may end at the start or after 'a'.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
FOLLOWS = {"su", "ua", "au"}
SYMBOLS = [(p, q) for p in NEXT for q in NEXT if p == q or (q and (p, q) != ("u", "s") and (p, q) != ("a", "s"))]
RULES = [(i, [(SYMBOLS.index((p, r)), SYMBOLS.index((r, q))) for r in NEXT if (p, r) in SYMBOLS and (r, q) in SYMBOLS]) for i, (p, q) in enumerate(SYMBOLS)]
GOALS = [SYMBOLS.index(("", "")), SYMBOLS.index(("", "a"))]

SOUND, TRUNCATED, LOST = range(3)
BLOCK = 8  # turns of a span that is remembered by its kinds
REMEMBERED = 20_000
PIECE = 4096  # turns that one task parses before it hands the span on

PIECE_TYPE = (
    "conv_id {id}, part int, number int, first_turn long, last_turn long, turns long, first_initial string, last_initial string, "
    "illegal long, blank long, duplicate long, truncated long, costs array<long>, edits array<string>"
)
REPORT_TYPE = "conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
TURN_TYPE = "conv_id {id}, place long, role string, text string, edit string"


def least(options) -> tuple[int, str] | None:
    return min((x for x in options if x), default=None)


def join(left: tuple, right: tuple) -> tuple:
    """The span of two neighbouring spans: the cheapest way for every symbol."""
    out = []
    for _, splits in RULES:
        best = None
        for i, j in splits:
            x, y = left[i], right[j]
            if x and y and (best is None or x[0] + y[0] <= best[0]):
                found = (x[0] + y[0], x[1] + y[1])
                if best is None or found < best:
                    best = found
        out.append(best)
    return tuple(out)


def inserted() -> tuple:
    """The span without turns: only insertions."""
    steps = [(0, "") if p == q else (PRICES["insert"], "I") if q in NEXT[p] and q != "s" else None for p, q in SYMBOLS]
    return join(tuple(steps), tuple(steps))


def turn_span(kind: str) -> tuple:
    """The span of one turn, written as its speaker ('-' for another) and its fault."""
    speaker, fault = kind[0], int(kind[1])
    extra = PRICES["keep_truncated"] if fault == TRUNCATED else 0

    def ways(p: str, q: str):
        if p == q:
            yield PRICES["delete"], "D"
        if q in NEXT[p] and q and fault != LOST:
            if q == speaker:
                yield PRICES["keep"] + extra, "K"
            if q != "s":
                yield PRICES["rerole"] + extra, "R"

    around = inserted()
    return join(join(around, tuple(least(ways(p, q)) for p, q in SYMBOLS)), around)


def join_all(spans: list[tuple]) -> tuple:
    """Join neighbouring spans in pairs until one is left."""
    while len(spans) > 1:
        spans = [join(*spans[i : i + 2]) if i + 1 < len(spans) else spans[i] for i in range(0, len(spans), 2)]
    return spans[0] if spans else inserted()


class Parser:
    """Parses turns, given by their kinds; short spans are remembered."""

    def __init__(self):
        self.known: dict[tuple, tuple] = {}

    def span(self, kinds: tuple[str, ...]) -> tuple:
        if kinds not in self.known:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[kinds] = turn_span(*kinds) if len(kinds) == 1 else join_all([self.span((k,)) for k in kinds])
        return self.known[kinds]

    def parse(self, kinds: list[str]) -> tuple:
        return join_all([self.span(tuple(kinds[i : i + BLOCK])) for i in range(0, len(kinds), BLOCK)])


def repaired(edits: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """(role, text, edit) of every turn after the repair."""
    last, at = "", 0
    speaker = lambda: SPEAKERS["a" if last == "u" else "u"]
    for role, text in turns:
        while edits[at] == "I":
            role_in = speaker()
            last = role_in[0]
            at += 1
            yield role_in, "", "I"
        edit, at = edits[at], at + 1
        if edit != "D":
            role = speaker() if edit == "R" else role
            last = role[0]
            yield role, text, edit
    for _ in edits[at:]:
        role_in = speaker()
        last = role_in[0]
        yield role_in, "", "I"


class Piece:
    """Turns of one conversation that follow each other, as far as one task has read them."""

    def __init__(self, conv_id):
        self.conv_id, self.kinds = conv_id, []
        self.first_turn = self.last_turn = self.first_initial = self.last_initial = None
        self.turns = self.illegal = self.blank = self.duplicate = self.truncated = 0

    def add(self, turn, initial: str, blank: bool, duplicate: bool, truncated: bool) -> None:
        fault = LOST if blank or duplicate else TRUNCATED if truncated else SOUND
        self.kinds.append(f"{initial if initial and initial in SPEAKERS else '-'}{fault}")
        self.blank += blank
        self.duplicate += duplicate and not blank
        self.truncated += fault == TRUNCATED
        self.turns += turn is not None and turn != self.last_turn
        self.first_turn = turn if self.first_turn is None else self.first_turn
        self.last_turn = turn
        if self.last_initial is None:
            self.first_initial = initial
        else:
            self.illegal += self.last_initial + initial not in FOLLOWS
        self.last_initial = initial

    def row(self, part: int, number: int, parser: Parser) -> dict:
        spans = parser.parse(self.kinds)
        own = {k: v for k, v in vars(self).items() if k != "kinds"}
        return own | {"part": part, "number": number, "costs": [s and s[0] for s in spans], "edits": [s and s[1] for s in spans]}


def summary(pieces: list[dict]) -> dict:
    """What a conversation's pieces, in order, say together; ``audit`` holds the cheapest edits."""
    total = lambda name: sum(p[name] for p in pieces)
    pairs = list(zip(pieces, pieces[1:]))
    numbers = [p[k] for p in pieces for k in ("first_turn", "last_turn") if p[k] is not None]
    distinct = total("turns") - sum(a["last_turn"] is not None and a["last_turn"] == b["first_turn"] for a, b in pairs)
    spans = join_all([tuple(c if c is None else (c, e) for c, e in zip(p["costs"], p["edits"])) for p in pieces])
    cost, audit = least(spans[g] for g in GOALS)
    return {
        "gaps": numbers[-1] - numbers[0] + 1 - distinct if numbers else 0,
        **{name: total(name) for name in ("blank", "duplicate", "truncated")},
        "illegal": total("illegal") + sum(a["last_initial"] + b["first_initial"] not in FOLLOWS for a, b in pairs),
        "cost": cost,
        "audit": audit,
    }


def schema_of(df: DataFrame, ddl: str) -> tuple[str, pa.Schema]:
    """A result type whose conversation id has the type that ``df`` gives it."""
    from pyspark.sql.pandas.types import to_arrow_schema

    ddl = ddl.format(id=df.schema["conv_id"].dataType.simpleString())
    return ddl, to_arrow_schema(df.sparkSession.createDataFrame([], ddl).schema)


def with_faults(turns: DataFrame) -> DataFrame:
    """Mark blank and truncated turns, and give those whose words repeat the number of the first."""
    empty = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    rows = pick(turns, "conv_id", "turn", "role", "text").select("conv_id", F.col("turn").cast("long").alias("turn"), empty("role"), empty("text"))
    conversation = F.coalesce(F.col("conv_id").cast("string"), F.lit("none"))
    rows = rows.withColumns({
        "said": F.md5(F.concat(F.md5(conversation), F.md5("role"), "text")),
        "blank": ~F.col("text").rlike(r"[^\x20\x09-\x0D]"),
        "truncated": ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"),
        "rank": F.coalesce("turn", F.lit(-(2**63))),
    })
    repeated = rows.groupBy("said").agg(F.min("rank").alias("first_rank"), F.count("*").alias("n")).where("n > 1").drop("n")
    return rows.join(repeated, "said", "left").withColumn("later", F.coalesce(F.col("rank") > F.col("first_rank"), F.lit(False)))


ORDER = ["turn", "role", "text"]


def pieces_of(turns: DataFrame) -> DataFrame:
    """Parse all conversations in pieces; a long one is spread over many tasks."""
    ddl, schema = schema_of(turns, PIECE_TYPE)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, piece, before, done = TaskContext.get().partitionId(), 0, None, None, []
        parser = Parser()
        names = ("conv_id", "turn", "initial", "said", "blank", "later", "truncated")
        for batch in batches:
            for conv_id, turn, initial, said, blank, later, truncated in zip(*[batch.column(n).to_pylist() for n in names]):
                if piece is None or piece.conv_id != conv_id or len(piece.kinds) == PIECE:
                    if piece:
                        done.append(piece.row(part, number, parser))
                        number += 1
                    piece = Piece(conv_id)
                piece.add(turn, initial, blank, later or (turn, said) == before, truncated)
                before = turn, said
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        if piece:
            yield pa.RecordBatch.from_pylist([piece.row(part, number, parser)], schema)

    ordered = with_faults(turns).repartitionByRange("conv_id", *ORDER).sortWithinPartitions("conv_id", *ORDER)
    return ordered.select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "said", "blank", "later", "truncated").mapInArrow(read, ddl)


def replay(turns: DataFrame, conversations: DataFrame | None, finish, result: str) -> DataFrame:
    """Bring each conversation's pieces and turns together and call ``finish(conv_id, report, turns)``.

    ``turns`` are read one by one, so that a conversation of any length fits in memory, apart from
    its letters. ``finish`` yields rows of the result.
    """
    ddl, schema = schema_of(turns, result)
    plain = pick(turns, "conv_id", "turn", "role", "text")
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    rows = plain.select("conv_id", F.lit(2).alias("kind"), F.col("turn").cast("long").alias("turn"), text("role"), text("text"))
    pieces = pieces_of(turns)
    parsed = pieces.select("conv_id", F.lit(1).alias("kind"), F.struct(*[c for c in pieces.columns if c != "conv_id"]).alias("piece"))
    together = rows.unionByName(parsed, allowMissingColumns=True)
    if conversations is not None:
        ids = pick(conversations, "conv_id").distinct().withColumn("kind", F.lit(0))
        together = together.unionByName(ids, allowMissingColumns=True)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("conv_id", "kind", "role", "text", "piece")
        rows = (row for batch in batches for row in zip(*[batch.column(n).to_pylist() for n in names]))
        row, done = next(rows, None), []
        while row:
            conv_id, pieces = row[0], []
            while row and row[0] == conv_id and row[1] < 2:
                if row[1] == 1:
                    pieces.append(row[4])
                row = next(rows, None)

            def own_turns():
                nonlocal row
                while row and row[0] == conv_id and row[1] == 2:
                    yield row[2], row[3]
                    row = next(rows, None)

            for found in finish(conv_id, summary(pieces), own_turns()):
                done.append(found)
                if len(done) == 1000:
                    yield pa.RecordBatch.from_pylist(done, schema)
                    done = []
        if done:
            yield pa.RecordBatch.from_pylist(done, schema)

    order: list[str | Column] = ["conv_id", "kind", "piece.part", "piece.number", *ORDER]
    return together.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(read, ddl)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired conversations: one row per turn, with its place and how it came to be there."""

    def finish(conv_id, report, own):
        for place, (role, text, edit) in enumerate(repaired(report["audit"], own)):
            yield {"conv_id": conv_id, "place": place, "role": role, "text": text, "edit": edit}

    return replay(turns, None, finish, TURN_TYPE)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and a hash of the repaired turns.

    gaps counts turn numbers that are missing between the first and the last. Each turn counts for
    its first fault: blank, duplicate or truncated. illegal counts neighbours that may not follow
    each other. The hash is taken over ``role:text``, joined by line breaks. ``conversations`` lists
    ids (conv_id) to report even where no turn is left.
    """

    def finish(conv_id, report, own):
        digest = hashlib.sha256()
        for place, (role, text, _) in enumerate(repaired(report["audit"], own)):
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield {"conv_id": conv_id, **report, "repaired_sha256": digest.hexdigest()}

    return replay(turns, conversations, finish, REPORT_TYPE)
