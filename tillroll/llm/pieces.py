"""SentencePiece encoding and decoding of whole text columns.

The texts of a batch are cut where no piece can reach across: before each run
of spaces. Each distinct part is encoded once:

1. A suffix array indexes all parts together.
2. A binary search for every piece of the vocabulary finds the range of places
   where it occurs. Each place is an edge from one position to another.
3. The edges are sorted by the position where they end and relaxed in this
   order. For a byte-pair model the last piece of every prefix is the one edge
   whose piece would not have been merged with the last piece before it, which
   gives exactly the segmentation that merging pairs by score gives.

The results equal those of the sentencepiece library for byte-pair models with
byte fallback and identity normalisation, without begin or end markers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import utf8

SPACE = "▁"

# Characters indexed by one suffix array.
INDEX_CHARS = 1 << 20

# Rows encoded or decoded at once.
BATCH_ROWS = 4096

_NEVER = 1 << 30


def spaced_parts(texts: pa.Array, alone: np.ndarray | None = None) -> tuple[pa.Array, np.ndarray]:
    """All texts cut before each run of spaces, and the offsets of each text's parts.

    Each text gets the leading space that the models expect; an empty or null
    text has no parts. ``alone`` marks bytes that become parts of their own.
    """
    texts = pc.replace_substring(texts.cast(pa.large_string()), SPACE, " ")
    space, nothing = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
    spaced = pc.binary_join_element_wise(space, texts, nothing)
    texts = pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, spaced)
    body, offsets = utf8(texts)
    space = body == 0x20
    cut = space.copy()
    cut[1:] &= ~space[:-1]
    if alone is not None:
        single = alone[body]
        cut |= single
        cut[1:] |= single[:-1]
    starts = offsets[:-1]
    cut[starts[starts < offsets[1:]]] = True
    at = np.append(np.flatnonzero(cut), len(body))
    parts = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(body))
    return parts, np.searchsorted(at[:-1], offsets)


class PieceIndex:
    """The vocabulary of a byte-pair model, prepared for encoding and decoding arrays of texts."""

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = processor.get_piece_size()
        names = [processor.id_to_piece(i) for i in range(size)]
        marker = [processor.is_control(i) or processor.is_unknown(i) for i in range(size)]
        is_byte = [processor.is_byte(i) for i in range(size)]
        self.bytes = np.zeros(256, np.int32)
        self.texts = []
        for i, name in enumerate(names):
            if is_byte[i]:
                self.bytes[int(name[3:5], 16)] = i
                self.texts.append(bytes([int(name[3:5], 16)]))
            elif marker[i]:
                self.texts.append(" ⁇ ".encode() if processor.is_unknown(i) else b"")
            else:
                self.texts.append(name.replace(SPACE, " ").encode())

        spelled = {name: i for i, name in enumerate(names) if not (marker[i] or is_byte[i])}
        scores = np.array([processor.get_score(i) for i in range(size)])
        # Merges with a lower rank come first; equal scores share a rank.
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int64)
        letters = sorted({c for name in spelled for c in name})
        self.letter = np.zeros(0x110000, np.uint16 if len(letters) < 1 << 16 else np.uint32)
        self.letter[[ord(" " if c == SPACE else c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.bits = int(len(letters)).bit_length()
        # ASCII characters that no piece holds, such as line breaks.
        self.alone = np.append(self.letter[:128] == 0, np.zeros(128, bool))
        self._learn_merges(spelled)

        usable = sorted(i for name, i in spelled.items() if self.whole[i])
        self.ids = np.array(usable, np.int64)
        self.lengths = np.array([len(names[i]) for i in usable], np.int64)
        self.spelling = np.zeros((len(usable), self.lengths.max()), np.int64)
        for row, i in enumerate(usable):
            self.spelling[row, : len(names[i])] = self.letter[[ord(" " if c == SPACE else c) for c in names[i]]]
        self.memo = np.zeros(1 << 22, np.int64)

    def _learn_merges(self, spelled: dict[str, int]) -> None:
        """For each piece the two it is merged from last, and the pairs that merge into a piece."""
        size = len(self.rank)
        self.left, self.right = np.full(size, -1), np.full(size, -1)
        self.whole = np.zeros(size, bool)
        pairs = {}
        for name, i in spelled.items():
            for cut in range(1, len(name)):
                pair = spelled.get(name[:cut]), spelled.get(name[cut:])
                if None not in pair:
                    pairs[pair] = i
        for name, i in spelled.items():
            parts = [spelled.get(c) for c in name]
            while len(parts) > 1:
                merges = [(self.rank[pairs[p]], k) for k, p in enumerate(zip(parts, parts[1:])) if p in pairs]
                if not merges:
                    break
                k = min(merges)[1]
                last = parts[k], parts[k + 1]
                parts[k : k + 2] = [pairs[last]]
            self.whole[i] = parts == [i]
            if self.whole[i] and len(name) > 1:
                self.left[i], self.right[i] = last
        # When a piece can exist: after all merges within it.
        self.since = np.where(self.left < 0, -1, self.rank)
        for name, i in sorted(spelled.items(), key=lambda item: len(item[0])):
            if self.left[i] >= 0:
                self.since[i] = max(self.rank[i], self.since[self.left[i]], self.since[self.right[i]])
        keys = np.array([a * size + b for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_rank = keys[order], self.rank[np.array(list(pairs.values()))[order]]

    def _stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether adjacent pieces a and b both survive: no merge across their border came first.

        Undoes the merges inside both pieces, the latest first, and checks at
        each stage whether the pieces at the border would have merged instead.
        """
        size = len(self.rank)
        apart, rows = np.ones(len(a), bool), np.arange(len(a))
        until, in_b = np.full(len(a), _NEVER), np.zeros(len(a), bool)
        while len(rows):
            at = np.minimum(np.searchsorted(self.pair_keys, key := a * size + b), len(self.pair_keys) - 1)
            rank = np.where(self.pair_keys[at] == key, self.pair_rank[at], _NEVER)
            joins = (rank < until) | ((rank == until) & in_b & (rank < _NEVER))
            apart[rows[joins]] = False
            undo_b = self.since[b] >= self.since[a]
            going = ~joins & (np.maximum(self.since[a], self.since[b]) >= 0)
            until = np.where(undo_b, self.rank[b], self.rank[a])
            a, b = np.where(undo_b, a, self.right[a]), np.where(undo_b, self.left[b], b)
            rows, a, b, until, in_b = rows[going], a[going], b[going], until[going], undo_b[going]
        return apart

    def _fits(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """``_stay_apart`` with a memory of earlier answers; a negative ``before`` is a border."""
        key = (before * len(self.rank) + piece) * 2 + 2
        slot = ((key * 0x9E3779B97F4A7C1) >> 20) & (len(self.memo) - 1)
        held = self.memo[slot]
        out = (held & 1).astype(bool)
        new = np.flatnonzero((held | 1 != key | 1) & (before >= 0))
        if len(new):
            pairs, back = np.unique(key[new], return_inverse=True)
            pair = (pairs - 2) // 2
            fits = self._stay_apart(pair // len(self.rank), pair % len(self.rank))
            out[new] = fits[back]
            self.memo[slot[new]] = key[new] | out[new]
        return out | (before < 0)

    def _suffixes(self, text: np.ndarray) -> np.ndarray:
        """Places in ``text`` sorted by as many following letters as the longest piece has."""
        reach = 60 // self.bits
        padded = np.concatenate([text, np.zeros(reach, text.dtype)])
        key = np.zeros(len(text), np.int64)
        for k in range(reach):
            key = (key << self.bits) | padded[k : k + len(text)]
        while True:
            order = np.argsort(key)
            if reach >= self.spelling.shape[1]:
                return order
            ordered = key[order]
            rank = np.empty(len(text), np.int64)
            rank[order] = np.cumsum(np.append(True, ordered[1:] != ordered[:-1]))
            key = rank << 31
            key[:-reach] |= rank[reach:]
            reach *= 2

    def _occurrences(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``spelling`` and the places where each occurs in ``text``."""
        order = self._suffixes(text)
        padded = np.concatenate([text, np.zeros(self.spelling.shape[1], text.dtype)])
        low, high = np.zeros(len(self.ids), np.int64), np.full(len(self.ids), len(text))
        for depth in range(self.spelling.shape[1]):
            rows = np.flatnonzero((self.lengths > depth) & (low < high))
            wanted = self.spelling[rows, depth]
            first, last = low[rows], high[rows]
            for ends, beyond in ((low, 0), (high, 1)):
                lo, hi = first.copy(), last.copy()
                while (busy := lo < hi).any():
                    middle = (lo + hi) // 2
                    less = busy & (padded[order[np.minimum(middle, len(text) - 1)] + depth] < wanted + beyond)
                    lo, hi = np.where(less, middle + 1, lo), np.where(busy & ~less, middle, hi)
                ends[rows] = lo
        count = high - low
        piece = np.repeat(np.arange(len(self.ids)), count)
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return piece, order[np.repeat(low, count) + within]

    def _segment(self, text: np.ndarray) -> np.ndarray:
        """The id of the piece that starts at each place of ``text``, -1 where none does.

        Zeros in ``text`` are borders.
        """
        piece, start = self._occurrences(text)
        place = np.arange(len(text) + 1)
        border = np.append(True, text == 0)
        origin = np.maximum.accumulate(np.where(border, place, 0))
        end = start + self.lengths[piece]
        reached = end - origin[start]
        order = np.argsort(reached.astype(np.uint16) if len(reached) and reached.max() < 1 << 16 else reached, kind="stable")
        ids, start, end, reached = self.ids[piece[order]], start[order], end[order], reached[order]
        # The last piece of the text up to each place, and where it starts.
        last, since = np.full(len(text) + 1, -1), place.copy()
        bounds = np.flatnonzero(np.diff(reached, prepend=-1, append=-1))
        for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            before = last[start[lo:hi]]
            fits = np.flatnonzero(self._fits(before, ids[lo:hi])) + lo
            last[end[fits]], since[end[fits]] = ids[fits], start[fits]
        out = np.full(len(text), -1)
        at = np.flatnonzero(np.append(text == 0, True) & ~border)
        while len(at):
            out[since[at]] = last[at]
            at = since[at]
            at = at[~border[at]]
        return out

    def _encode_parts(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all parts, and the offsets of each part's ids."""
        chars = np.frombuffer("".join(parts.to_pylist()).encode("utf-32-le"), np.uint32)
        lengths = pc.utf8_length(parts).to_numpy(zero_copy_only=False)
        # One border after each part.
        place = np.arange(len(chars)) + np.repeat(np.arange(len(lengths)), lengths)
        text = np.zeros(len(chars) + len(lengths), np.int32)
        text[place] = self.letter[chars]
        found = self._segment(text)[place]
        unknown = text[place] == 0
        # A character outside the vocabulary becomes the pieces of its bytes.
        starts = found >= 0
        width = starts.astype(np.int64)
        width[unknown] = [len(chr(c).encode()) for c in chars[unknown]]
        ends = np.concatenate([[0], np.cumsum(width)])
        ids = np.empty(ends[-1], np.int32)
        ids[ends[:-1][starts]] = found[starts]
        spelled = "".join(map(chr, chars[unknown])).encode()
        ids[np.repeat(unknown, width)] = self.bytes[np.frombuffer(spelled, np.uint8)]
        return ids, ends[np.concatenate([[0], np.cumsum(lengths)])]

    def encode(self, texts: pa.Array) -> pa.Array:
        """A list of piece ids for each text; null and empty texts have none."""
        parts, at = spaced_parts(texts, self.alone)
        coded = parts.dictionary_encode()
        known = coded.dictionary
        sizes = np.cumsum(pc.binary_length(known).to_numpy(zero_copy_only=False))
        cuts = np.searchsorted(sizes, np.arange(0, sizes[-1] if len(sizes) else 0, INDEX_CHARS), "left")
        cuts = np.unique(np.append(cuts, len(known)))
        ids, ends = [np.empty(0, np.int32)], [np.zeros(1, np.int64)]
        for lo, hi in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            found, offsets = self._encode_parts(known.slice(lo, hi - lo))
            ids.append(found)
            ends.append(offsets[1:] + ends[-1][-1])
        lists = pa.LargeListArray.from_arrays(pa.array(np.concatenate(ends)), pa.array(np.concatenate(ids)))
        lists = lists.take(coded.indices)
        offsets = lists.offsets.to_numpy()[at]
        return pa.ListArray.from_arrays(pa.array((offsets - lists.offsets[0].as_py()).astype(np.int32)), lists.flatten())

    def decode(self, lists: pa.Array) -> pa.Array:
        """The text of each list of ids; null for null. Bytes that are no UTF-8 become U+FFFD."""
        lists = lists.cast(pa.large_list(pa.int32()))
        # Behind the texts of all pieces come those for the start of a text, without their space.
        table = pa.array([*self.texts, *(text.removeprefix(b" ") for text in self.texts)], pa.large_binary())
        ids = pc.fill_null(lists.flatten(), 0).to_numpy().astype(np.int64)
        offsets = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())])
        ids[offsets[:-1][offsets[:-1] < offsets[1:]]] += len(self.texts)
        joined = table.take(pa.array(ids))
        _, ends, body = joined.buffers()
        ends = np.frombuffer(ends, np.int64)[offsets] if len(ids) else offsets
        texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(ends), body or pa.py_buffer(b"")])
        try:
            texts = texts.cast(pa.string())
        except pa.ArrowInvalid:
            texts = pa.array([x.decode(errors="replace") for x in texts.to_pylist()], pa.string())
        return pc.if_else(lists.is_valid(), texts, None)


def read_model(path: str) -> PieceIndex:
    with open(path, "rb") as file:
        return PieceIndex(file.read())


def _replaced(df: DataFrame, old: str, new: dict[str, str], change: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """``df`` with the columns ``new`` (name and type) made from ``old`` in its place; columns of these names go."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Texts and ids of few rows at once keep both sides of the exchange small.
            for rows in (batch.slice(i, BATCH_ROWS) for i in range(0, batch.num_rows, BATCH_ROWS)):
                columns = [*rows.columns[:-1], *change(rows.columns[-1])]
                yield pa.RecordBatch.from_arrays(columns, names=[*rows.schema.names[:-1], *new])

    kept = [F.col(f"`{c}`") for c in df.columns if c != old and c not in new]
    added = [F.lit(None).cast(kind).alias(name) for name, kind in new.items()]
    return df.select(*kept, F.col(old)).mapInArrow(run, df.select(*kept, *added).schema)


def encoded(docs: DataFrame, index: PieceIndex, text: str = "text", ids: str = "piece_ids") -> DataFrame:
    """``docs`` with the piece ids of a text column in place of that column."""
    shared = docs.sparkSession.sparkContext.broadcast(index)
    return _replaced(docs, text, {ids: "array<int>"}, lambda texts: [shared.value.encode(texts)])


def decoded(df: DataFrame, index: PieceIndex, ids: str = "piece_ids", text: str = "text") -> DataFrame:
    """``df`` with the text of a column of piece ids in place of that column."""
    shared = df.sparkSession.sparkContext.broadcast(index)
    return _replaced(df, ids, {text: "string"}, lambda lists: [shared.value.decode(lists)])


def round_trip(docs: DataFrame, index: PieceIndex, text: str = "text") -> DataFrame:
    """``docs`` with ``piece_ids`` of a text column and ``decoded``, what they say, in its place."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def both(texts: pa.Array) -> list[pa.Array]:
        ids = shared.value.encode(texts)
        return [ids, shared.value.decode(ids)]

    return _replaced(docs, text, {"piece_ids": "array<int>", "decoded": "string"}, both)


def pieces_report(spark, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Piece ids of every document, and the text that they decode to."""
    index = read_model(model_path or default_model())
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return round_trip(docs, index)


def default_model() -> str:
    """The byte-pair model in the folder that TOKENIZER_DIR names."""
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
