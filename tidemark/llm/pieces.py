"""SentencePiece BPE encoding and decoding of whole texts in vectorised merge rounds.

A text is one run of characters, in which the library merges the best-ranked pair of neighbours, the leftmost first,
until no pair is left. Two neighbouring characters that no piece holds side by side are never merged, so texts are cut
there into words. Each distinct word of a slice of texts is encoded once, and all of them together: a flat array holds the
symbols of all words; a round finds the least pair rank of every word, merges its pairs of that rank from the left, and
closes the gaps. Words without a pair leave the array.

Merging several pairs of a word at once could differ from merging them one by one only if a merge makes a pair that ranks
no worse. The next round shows this, and such words are encoded again with one merge a round.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import text_slices

SPACE = "▁"  # how pieces write a space
CODES = 0x110000
NO_PAIR = np.iinfo(np.int32).max
SLICE_BYTES = 2 << 20

# A byte that is no UTF-8 becomes one replacement character, whatever follows it.
codecs.register_error("tidemark-each-byte", lambda error: ("�", error.start + 1))


@dataclass
class PieceTable:
    """What encoding and decoding need of a model.

    Symbols are piece ids. A character without a piece is the symbol ``len(texts) + code point`` and ends up as bytes.
    """

    texts: pa.Array  # the bytes that each id stands for
    spaced: np.ndarray  # ids whose piece starts with a space
    symbol: np.ndarray  # by code point
    place: np.ndarray  # by code point: row and column in ``joins``, 0 for characters that only stand alone
    joins: np.ndarray  # whether some piece holds two characters side by side
    pairs: np.ndarray  # sorted keys of mergeable pairs
    merged: np.ndarray
    rank: np.ndarray
    byte_ids: np.ndarray
    longest_run: int  # pieces of 2 to this many spaces exist and rank alike; 0 if that doesn't hold

    def _starts(self, codes: np.ndarray) -> np.ndarray:
        """Whether a word starts at each character."""
        place = self.place[codes]
        starts = np.append(True, ~self.joins[place[:-1], place[1:]])
        if self.longest_run and np.count_nonzero(codes == 32) > self.longest_run:
            # Spaces are merged last and from the left, so a long run ends up in pieces of the greatest length.
            at = np.arange(len(codes))
            since = at - np.maximum.accumulate(np.where(codes == 32, -1, at)) - 1
            starts |= (codes == 32) & (since > 0) & (since % self.longest_run == 0)
        return starts

    def _merge(self, symbols: np.ndarray, sizes: np.ndarray, singly: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of words with ``sizes`` symbols each: all final symbols, and their number in each word."""
        given, word = symbols, np.repeat(np.arange(len(sizes)), sizes)
        last, several = np.full(len(sizes), -1), np.zeros(len(sizes), bool)
        again, ended = np.zeros(len(sizes), bool), []
        symbols = symbols.copy()
        while len(symbols):
            key = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            rank = np.append(np.where((self.pairs[at] == key) & (word[:-1] == word[1:]), self.rank[at], NO_PAIR), NO_PAIR)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            own, n = word[first], np.diff(np.append(first, len(word)))
            least = np.minimum.reduceat(rank, first)
            early = several[own] & (least <= last[own])
            again[own[early]] = True
            over = np.repeat((least == NO_PAIR) | early, n)
            ended.append((symbols[over], word[over]))
            # Of neighbouring pairs that share a symbol, every second one is merged.
            found = np.flatnonzero((rank == np.repeat(least, n)) & ~over)
            run = np.append(True, np.diff(found) > 1)[: len(found)]
            nth = np.arange(len(found)) - np.maximum.accumulate(np.where(run, np.arange(len(found)), 0)) if len(found) else found
            found = found[nth % 2 == 0]
            if singly:
                found = found[np.append(True, np.diff(word[found]) > 0)[: len(found)]]
            merges = np.bincount(word[found], minlength=len(sizes))
            last[own], several = least, merges > 1
            symbols[found] = self.merged[at[found]]
            stays = ~over
            stays[found + 1] = False
            symbols, word = symbols[stays], word[stays]
        symbols, word = (np.concatenate(x) for x in zip(*ended)) if ended else (given, word)
        if again.any():
            right = ~again[word]
            redone, sizes_redone = self._merge(given[np.repeat(again, sizes)], sizes[again], singly=True)
            symbols = np.append(symbols[right], redone)
            word = np.append(word[right], np.repeat(np.flatnonzero(again), sizes_redone))
        return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(sizes))

    def _words(self, words: pa.Array) -> pa.ListArray:
        """The ids of each word."""
        at, data = np.frombuffer(words.buffers()[1], np.int32), words.buffers()[2]
        codes = np.frombuffer(str(data[: int(at[len(words)])], "utf-8").encode("utf-32-le"), np.uint32)
        symbols, n = self._merge(self.symbol[codes].astype(np.int64), np.asarray(pc.utf8_length(words)).astype(np.int64))
        unknown = np.flatnonzero(symbols >= len(self.texts))
        if len(unknown):
            as_bytes = [self.byte_ids[list(chr(s - len(self.texts)).encode())] for s in symbols[unknown].tolist()]
            extra = np.zeros(len(symbols), np.int64)
            extra[unknown] = [len(b) - 1 for b in as_bytes]
            after = np.append(0, np.cumsum(extra + 1))
            out = np.repeat(symbols, extra + 1)
            for at, ids in zip(after[unknown], as_bytes):
                out[at : at + len(ids)] = ids
            symbols, n = out, np.diff(after[np.append(0, np.cumsum(n))])
        return pa.ListArray.from_arrays(np.append(0, np.cumsum(n)).astype(np.int32), pa.array(symbols.astype(np.int32)))

    def _encode(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        data = b"".join(texts)
        codes = np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)
        if not len(codes):
            return pa.array([], pa.int32()), np.zeros(len(texts), np.int64)
        width = 1 + (codes > 0x7F).astype(np.int8) + (codes > 0x7FF) + (codes > 0xFFFF)
        at = np.append(0, np.cumsum(width, dtype=np.int64))
        ends = np.cumsum([len(t) for t in texts])
        starts = self._starts(codes)
        starts[np.searchsorted(at, ends[ends < len(data)])] = True
        offsets = np.append(at[:-1][starts], len(data))
        words = pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)).dictionary_encode()
        ids = self._words(words.dictionary).take(words.indices)
        return ids.flatten(), np.diff(np.append(0, np.asarray(ids.offsets)[np.searchsorted(offsets, ends)]))

    def _parts(self, text: bytes) -> Iterator[bytes]:
        """A long text in parts that end between words."""
        at, size = 0, SLICE_BYTES
        while at < len(text):
            part = text[at : at + size]
            if at + size < len(text):
                codes = np.frombuffer(part.decode("utf-8", "ignore").encode("utf-32-le"), np.uint32)
                cut = int(np.flatnonzero(self._starts(codes))[-1])
                part = codes[:cut].tobytes().decode("utf-32-le").encode()
            if part:
                yield part
                at, size = at + len(part), SLICE_BYTES
            else:
                size *= 2

    def encode(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """All ids of ``texts`` in one array, and the number of ids of each text."""
        texts = [b" " + t if t else t for t in texts]
        if len(texts) != 1 or len(texts[0]) <= SLICE_BYTES:
            return self._encode(texts)
        parts = [self._encode([part])[0] for part in self._parts(texts[0])]
        return pa.concat_arrays(parts), np.array([sum(map(len, parts))])

    def decode(self, ids: pa.Array, ends: np.ndarray) -> list[str]:
        """The texts whose ids end at ``ends``."""
        found = self.texts.take(ids)
        data, at = found.buffers()[2], np.frombuffer(found.buffers()[1], np.int32)[: len(found) + 1]
        starts = np.append(0, ends[:-1])
        # Encoding puts a space before a text. The first piece with bytes shows it; begin and end marks have none.
        first = np.searchsorted(at, at[starts], side="right") - 1
        lead = np.append(self.spaced[np.asarray(ids)], False)[first] & (first < ends)
        return [str(data[a:b], "utf-8", "tidemark-each-byte") if b > a else ""
                for a, b in zip((at[starts] + lead).tolist(), at[ends].tolist())]


def load_pieces(model: bytes) -> PieceTable:
    """Read a SentencePiece BPE model that has byte pieces and changes nothing in a text but spaces."""
    from sentencepiece import SentencePieceProcessor
    library = SentencePieceProcessor(model_proto=model)
    ids = range(library.get_piece_size())
    if not any(map(library.is_byte, ids)) or library.normalize(" ﬁ\t  A ") != f"{SPACE * 2}ﬁ\t{SPACE * 2}A{SPACE}":
        raise ValueError("the model must have byte pieces, put a space before texts and leave them as they are otherwise")
    texts, byte_ids, known = [], np.zeros(256, np.int64), {}
    for i in ids:
        piece = library.id_to_piece(i)
        if library.is_byte(i):
            texts.append(bytes([int(piece[3:-1], 16)]))
            byte_ids[texts[-1][0]] = i
        elif library.is_control(i) or library.is_unknown(i):
            texts.append(b"" if library.is_control(i) else library.decode([i]).encode())
        else:
            texts.append(piece.replace(SPACE, " ").encode())
            known[piece] = i

    symbol = np.arange(CODES, dtype=np.int32) + len(texts)
    for piece, i in known.items():
        if len(piece) == 1:
            symbol[ord(piece)] = i
    symbol[32] = symbol[ord(SPACE)]
    long = [p for p in known if len(p) > 1]
    chars = sorted(set("".join(long)))
    place = np.zeros(CODES, np.uint16)
    place[[ord(c) for c in chars]] = np.arange(1, len(chars) + 1)
    place[32] = place[ord(SPACE)]
    joins = np.zeros((len(chars) + 1, len(chars) + 1), bool)

    worse = {score: n for n, score in enumerate(sorted({library.get_score(known[p]) for p in long}, reverse=True))}
    pairs = {}
    for piece in long:
        i = known[piece]
        for a, b in zip(piece, piece[1:]):
            joins[place[ord(a)], place[ord(b)]] = True
        for cut in range(1, len(piece)):
            left, right = (int(symbol[ord(x)]) if len(x) == 1 else known.get(x) for x in (piece[:cut], piece[cut:]))
            if left is not None and right is not None:
                pairs[left << 32 | right] = (i, worse[library.get_score(i)])
    keys = np.array(sorted(pairs), np.int64)
    merged, rank = np.array([pairs[k] for k in keys.tolist()], np.int64).T

    runs = sorted(len(p) for p in long if set(p) == {SPACE})
    alike = {worse[library.get_score(known[SPACE * n])] for n in runs} == {len(worse) - 1}
    mixed = any(SPACE * 2 in p for p in long if set(p) != {SPACE})
    longest = runs[-1] if runs == list(range(2, len(runs) + 2)) and alike and not mixed else 0
    spaced = np.array([t.startswith(b" ") and not library.is_unknown(i) for i, t in enumerate(texts)])
    return PieceTable(pa.array(texts, pa.binary()), spaced, symbol, place, joins, keys, merged, rank.astype(np.int32), byte_ids, longest)


def encode_pieces(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The piece ids of every whole text: the id and ``ids``, an array without begin or end ids.

    Null and empty texts give no ids. One row per input row, repeated ids and rows included; other columns are not
    looked at. ``model`` is the content of a model file.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_pieces(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, "text", SLICE_BYTES):
                ids, sizes = shared.value.encode(texts)
                lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), ids)
                yield pa.RecordBatch.from_arrays([part.column(0), lists], ["id", "ids"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, ids array<int>").withColumnRenamed("id", id_col)


def decode_pieces(encoded: DataFrame, model: bytes, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The text of every array of piece ids: the id, ``ids`` and ``text``.

    A null or empty array gives an empty text. Bytes that aren't UTF-8 give a replacement character each. Begin and end
    marks give nothing; bytes on both sides of one are read as neighbours.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(load_pieces(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.append(0, np.cumsum(np.asarray(pc.list_value_length(batch.column(1)), dtype=np.int64)))
            start = 0
            while start < batch.num_rows:
                end = max(start + 1, int(np.searchsorted(total, total[start] + SLICE_BYTES, side="right")) - 1)
                part = batch.slice(start, end - start)
                texts = shared.value.decode(part.column(1).flatten(), total[start + 1 : end + 1] - total[start])
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], ["id", "ids", "text"])
                start = end

    ids = F.coalesce(F.col(ids_col), F.array().cast("array<int>"))
    rows = encoded.select(F.col(id_col).cast("long").alias("id"), ids.alias("ids"))
    return rows.mapInArrow(run, "id long, ids array<int>, text string").withColumnRenamed("id", id_col)
