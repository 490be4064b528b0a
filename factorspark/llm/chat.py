"""Format conversations for training, emitting shared openings once.

Conversations that begin with the same turns form a prefix tree.  Sorting them
by a chain of hashes, one per turn, puts the tree in depth-first order: each
conversation then adds only the turns that the one before it does not share.
The result is one long stream of characters.  Every conversation's new part
says where it starts, which earlier stretches it continues (its ancestors, to
which attention is limited) and at which position of the conversation it goes
on.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorspark.llm.workers import map_batches
from factorspark.session import cut_lineage, shuffle_partitions

OPEN, CLOSE = "<s>", "</s>"
CONTROL = regex.compile(r"([<\[])(\\*)(/?s>|/?INST\])")
ESCAPED = regex.compile(r"([<\[])\\(\\*)(/?s>|/?INST\])")
TURN = regex.compile(r"<s>(.*?)\n(.*?)</s>", regex.DOTALL)
LEARNED_ROLE = "assistant"
DIGEST = 16

SPANS = "array<struct<start:bigint,end:bigint>>"
STREAM = f"conv_id bigint, start bigint, position bigint, text string, context {SPANS}, loss {SPANS}"
READ = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
)


def escape(text: str) -> str:
    """Put a backslash into control strings; those that hold some already get one more."""
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn between marks, and where its own text lies in it."""
    head = OPEN + escape(role).replace("%", "%25").replace("\n", "%0A") + "\n"
    body = escape(text)
    return f"{head}{body}{CLOSE}", len(head), len(head) + len(body)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of a formatted conversation."""
    return [
        (unescape(role.replace("%0A", "\n").replace("%25", "%")), unescape(text))
        for role, text in TURN.findall(formatted)
    ]


class TreeWalk:
    """The branch of the tree that the stream has reached.

    ``branch`` has, for each turn, its digest, the start of the stretch that
    holds it and its own end, both as places in the stream.
    """

    def __init__(self, at: int = 0, branch: Iterable[tuple[bytes, int, int]] = ()):
        self.at, self.branch = at, list(branch)

    def shared(self, digests: list[bytes]) -> int:
        """How many first turns the branch has in common with a conversation."""
        same = 0
        for (known, _, _), digest in zip(self.branch, digests):
            if known != digest:
                break
            same += 1
        return same

    def enter(self, digests: list[bytes], lengths: list[int]) -> int:
        """Move to a conversation; returns how many of its turns are there already."""
        same, start = self.shared(digests), self.at
        del self.branch[same:]
        for digest, length in zip(digests[same:], lengths[same:]):
            self.at += length
            self.branch.append((digest, start, self.at))
        return same

    def context(self, turns: int) -> list[dict]:
        """The stretches that hold the branch's first turns."""
        ends = {start: end for _, start, end in self.branch[:turns]}
        return [{"start": start, "end": end} for start, end in ends.items()]


def _digests(path: bytes) -> list[bytes]:
    return [path[i : i + DIGEST] for i in range(0, len(path), DIGEST)]


def _with_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = []
        for turns in batch.column("turns").to_pylist():
            digest, path = b"", []
            for turn in turns:
                role, text = turn["role"].encode(), turn["text"].encode()
                digest = blake2b(b"%b%d %b%b" % (digest, len(role), role, text), digest_size=DIGEST).digest()
                path.append(digest)
            paths.append(b"".join(path))
        yield batch.append_column("path", pa.array(paths, pa.binary()))


def _outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row a partition: its first conversation, the length of its stream and the last branch."""
    walk, first = TreeWalk(), None
    for batch in batches:
        for path, lengths in zip(batch.column("path").to_pylist(), batch.column("lengths").to_pylist()):
            first = first or (path, lengths)
            walk.enter(_digests(path), lengths)
    if first:
        digests, starts, ends = zip(*walk.branch) if walk.branch else ((), (), ())
        yield pa.record_batch({
            "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
            "first": pa.array([first[0]], pa.binary()), "lengths": pa.array([first[1]], pa.list_(pa.int64())),
            "total": pa.array([walk.at], pa.int64()), "last": pa.array([b"".join(digests)], pa.binary()),
            "starts": pa.array([list(starts)], pa.list_(pa.int64())),
            "ends": pa.array([list(ends)], pa.list_(pa.int64())),
        })


def _beginnings(outlines: Iterable) -> dict[int, tuple[int, list]]:
    """Where in the stream each partition begins, and on which branch."""
    walk, found = TreeWalk(), {}
    for row in outlines:
        found[row["part"]] = (walk.at, list(walk.branch))
        same = walk.shared(_digests(bytes(row["first"])))
        known, base = sum(row["lengths"][:same]), walk.at
        place = lambda x: base + max(0, x - known)
        last = zip(_digests(bytes(row["last"])), row["starts"], row["ends"])
        walk.branch = [
            walk.branch[i] if end <= known else (digest, place(start), place(end))
            for i, (digest, start, end) in enumerate(last)
        ]
        walk.at = place(row["total"])
    return found


def pack_conversations(turns: DataFrame) -> DataFrame:
    """Write all conversations as one depth-first stream.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored.
    Null roles and texts count as empty; turns of equal number are ordered by
    role and text, and repeated rows stay.  Returns one row a conversation:

    * ``text`` - what it adds to the stream, empty if another one has it all,
      and ``start``, where in the stream that begins;
    * ``position`` - place in the conversation of the added text's first
      character; the next ones count on from there;
    * ``context`` - the earlier stretches of the stream that it continues;
      with its own text up to a character, all that the character may attend to;
    * ``loss`` - the parts of ``text`` to learn from: what assistants say.
    """
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ))).alias("turns"))
    kind = "array<struct<turn:bigint,role:string,text:string>>"
    paths = map_batches(
        whole.select("conv_id", F.col("turns").cast(kind).alias("turns")), _with_paths,
        f"conv_id bigint, turns {kind}, path binary",
    )
    ordered = cut_lineage(
        paths.repartitionByRange(shuffle_partitions(turns.sparkSession), "path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
    )

    def outlined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _outline(
            pa.record_batch({"path": b.column("path"), "lengths": pa.array(
                [[len(format_turn(t["role"], t["text"])[0]) for t in c] for c in b.column("turns").to_pylist()],
                pa.list_(pa.int64()),
            )}) for b in batches
        )

    outlines = map_batches(
        ordered, outlined,
        "part int, first binary, lengths array<bigint>, total bigint, last binary,"
        " starts array<bigint>, ends array<bigint>",
    )
    # One conversation's outline for each partition passes through here.
    beginnings = turns.sparkSession.sparkContext.broadcast(_beginnings(
        sorted(outlines.toLocalIterator(), key=lambda r: r["part"])
    ))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walk = TreeWalk(*beginnings.value.get(TaskContext.get().partitionId(), ()))
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                formatted = [format_turn(t["role"], t["text"]) for t in row["turns"]]
                start = walk.at
                same = walk.enter(_digests(row["path"]), [len(text) for text, _, _ in formatted])
                at, loss = 0, []
                for turn, (text, begin, end) in zip(row["turns"][same:], formatted[same:]):
                    if turn["role"] == LEARNED_ROLE:
                        loss.append({"start": at + begin, "end": at + end})
                    at += len(text)
                rows.append({
                    "conv_id": row["conv_id"], "start": start, "position": sum(len(t) for t, _, _ in formatted[:same]),
                    "text": "".join(t for t, _, _ in formatted[same:]), "context": walk.context(same), "loss": loss,
                })
            yield pa.RecordBatch.from_pylist(rows, schema=_STREAM_SCHEMA)

    return map_batches(ordered, packed, STREAM)


_SPAN_LIST = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_STREAM_SCHEMA = pa.schema([
    ("conv_id", pa.int64()), ("start", pa.int64()), ("position", pa.int64()), ("text", pa.string()),
    ("context", _SPAN_LIST), ("loss", _SPAN_LIST),
])


def unpack_conversations(stream: DataFrame) -> DataFrame:
    """(conv_id, pieces): each conversation's stretches of text in order, with their loss spans."""
    added = stream.where("text != ''").select(
        F.col("start").alias("_start"), F.col("text").alias("_text"), F.col("loss").alias("_loss")
    )
    own = stream.select("conv_id", F.array_append(
        "context", F.struct("start", (F.col("start") + F.length("text")).alias("end"))
    ).alias("parts"))
    return (
        own.select("conv_id", F.posexplode_outer("parts").alias("place", "part"))
        .join(added, F.col("part.start") == F.col("_start"), "left")
        .select("conv_id", F.struct(
            "place", F.substring("_text", F.lit(1), (F.col("part.end") - F.col("part.start")).cast("int")).alias("text"),
            F.filter("_loss", lambda s: s["end"] <= F.col("part.end") - F.col("part.start")).alias("loss"),
        ).alias("piece"))
        .groupBy("conv_id").agg(F.sort_array(F.collect_list("piece")).alias("pieces"))
    )


def digest_conversations(stream: DataFrame) -> DataFrame:
    """Read every conversation back from the stream and condense what it says.

    Returns conv_id, n_turns, turns_sha256 (role, line break, text, line break
    of each turn), loss_chars and loss_sha256 (all text to learn from) and
    formatted_chars.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                pieces = [(p["text"], p["loss"]) for p in row["pieces"] if p["text"]]
                formatted = "".join(text for text, _ in pieces)
                turns = read_turns(formatted)
                learned = "".join(unescape(text[s["start"] : s["end"]]) for text, loss in pieces for s in loss)
                said = "".join(f"{role}\n{text}\n" for role, text in turns)
                rows.append((
                    row["conv_id"], len(turns), sha256(said.encode()).hexdigest(),
                    len(learned), sha256(learned.encode()).hexdigest(), len(formatted),
                ))
            names = [part.split()[0] for part in READ.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names=names)

    return map_batches(unpack_conversations(stream), read, READ)
