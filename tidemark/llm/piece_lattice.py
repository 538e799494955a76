"""SentencePiece encoding by n-best search over the piece lattice, and decoding."""

from __future__ import annotations

import heapq
import math
import re
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import without

MARK = "▁"  # how a model file writes a space
# What no piece crosses: the end of a run of letters before a space, and line feeds.
SEGMENT = re.compile(r"\n| *[^ \n]+| +")
# Distinct segments a Python process remembers; with more, it starts anew at the next batch.
REMEMBERED = 200_000
UNKNOWN_PENALTY = 10.0
# Texts encoded at once, so that their ids need little memory.
PART = 500
# So many of the longest segments are searched one by one: few are too few for a step over all of them.
LONGEST = 50
CHARACTERS = 1 << 21  # more than there are code points

Edge = tuple[int, int, float]  # start, entry of the piece table, score
CHANGE = pa.struct([("segment", pa.int32()), ("pieces", pa.list_(pa.int32()))])
ALTERNATIVES = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(CHANGE))]))


@dataclass
class PieceTable:
    """A model's pieces with their log-probabilities, and its pieces for single bytes."""

    scores: dict[str, tuple[int, float]]
    surface: list[bytes]  # by id
    byte_ids: list[int]
    unknown: float
    prefixes: dict[str, tuple[int, float] | tuple[()]]  # of all pieces; empty where no piece ends
    model: bytes  # the model file's content
    segments: Segments | None = None
    trie: Trie | None = None
    processor: sentencepiece.SentencePieceProcessor | None = None

    def known_segments(self) -> Segments:
        """What this process has searched, over all tasks that it runs; started anew when too large."""
        if self.segments is None or len(self.segments) > REMEMBERED:
            self.segments = Segments(self)
        return self.segments

    def library_ids(self, text: str) -> np.ndarray:
        """The ids that the library itself gives, which models trained with this tokenizer expect."""
        if self.processor is None:
            self.processor = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        return np.array(self.processor.encode(text, out_type=int), np.int32)

    @classmethod
    def load(cls, model_file: str) -> PieceTable:
        """Read a model that keeps texts as they are and has byte fallback.

        A unigram model's scores are log-probabilities. A BPE model holds merge ranks instead
        (whole numbers); by Zipf's law a piece of rank r then has a probability in proportion
        to 1 / (r + 2).
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.piece_size()
        surface, normal, byte_ids = [b""] * size, {}, [-1] * 256
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(piece[3:5], 16)] = i
                surface[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                normal[piece.replace(MARK, " ")] = (i, model.get_score(i))
                surface[i] = piece.replace(MARK, " ").encode()
        if -1 in byte_ids:
            raise ValueError("the model has no byte fallback")
        if any("\n" in p or " " in p.lstrip(" ") for p in normal):
            raise ValueError("the model has pieces that hold a line feed or a space after a letter")
        if all(score == int(score) for _, score in normal.values()):
            total = math.log(sum(1 / (r + 2) for r in range(len(normal))))
            normal = {
                p: (i, -math.log(min(-score, len(normal)) + 2) - total) for p, (i, score) in normal.items()
            }
        unknown = min(score for _, score in normal.values()) - UNKNOWN_PENALTY
        prefixes = {piece[:end]: () for piece in normal for end in range(1, len(piece))} | normal
        return cls(normal, surface, byte_ids, unknown, prefixes, model.serialized_model_proto())

    def lattice(self, segment: str) -> tuple[list[float], list[list[Edge]]]:
        """Forward Viterbi: the best score up to each place, and the pieces that end there.

        A character that is no piece itself becomes its bytes, marked by the entry -1.
        """
        best, ending = [0.0] + [-math.inf] * len(segment), [[] for _ in range(len(segment) + 1)]
        for start in range(len(segment)):
            for end in range(start + 1, len(segment) + 1):
                found = self.prefixes.get(segment[start:end])
                if not found and end == start + 1:
                    ending[end].append((start, -1, self.unknown))
                    best[end] = max(best[end], best[start] + self.unknown)
                elif found:
                    ending[end].append((start, *found))
                    best[end] = max(best[end], best[start] + found[1])
                if found is None:
                    break
        return best, ending

    def ids_of(self, segment: str, start: int, entry: int) -> Sequence[int]:
        return (entry,) if entry >= 0 else [self.byte_ids[b] for b in segment[start].encode("utf-8", "replace")]

    def n_best(self, segment: str, n: int) -> list[tuple[float, list[int]]]:
        """The n segmentations of highest total score, best first.

        A-star search from the end of the segment to its start. The forward score of a place
        is exactly what the rest of the way will add, so no path is followed that can't be
        among the next best. Of equal scores (to six decimals) the path that came furthest goes
        first; else the many equal ways through a long run of one letter would all grow at once.
        """
        best, ending = self.lattice(segment)
        found, count = [], 0
        queue: list[tuple[float, int, int, float, tuple | None]] = [(0.0, len(segment), 0, 0.0, None)]
        while queue and len(found) < n:
            _, place, _, behind, path = heapq.heappop(queue)
            if place == 0:
                ids: list[int] = []
                while path:
                    start, entry, path = path
                    ids += self.ids_of(segment, start, entry)
                found.append((behind, ids))
                continue
            for start, entry, score in ending[place]:
                count += 1
                total = behind + score
                loss = round(best[-1] - total - best[start], 6)
                heapq.heappush(queue, (loss, start, count, total, (start, entry, path)))
        return found

    def best(self, segment: str) -> tuple[float, list[int], float]:
        """The best segmentation with its score, and how far the second best falls behind.

        One forward pass keeps the two best scores up to each place: the second best way to a
        place ends with another piece, or is the second best way to where its last piece starts.
        """
        size, prefixes = len(segment), self.prefixes
        best, second = [0.0] + [-math.inf] * size, [-math.inf] * (size + 1)
        last = [(0, -1)] * (size + 1)
        for start in range(size):
            here, behind = best[start], second[start]
            for end in range(start + 1, size + 1):
                found = prefixes.get(segment[start:end])
                if found is None:
                    if end > start + 1:
                        break
                    found = (-1, self.unknown)
                elif not found:  # only the start of longer pieces
                    if end > start + 1:
                        continue
                    found = (-1, self.unknown)
                total = here + found[1]
                if total > best[end]:
                    second[end] = max(best[end], behind + found[1])
                    best[end], last[end] = total, (start, found[0])
                elif total > second[end]:
                    second[end] = total
        ids: list[Sequence[int]] = []
        place = size
        while place:
            start, entry = last[place]
            ids.append(self.ids_of(segment, start, entry))
            place = start
        return best[-1], [i for piece in reversed(ids) for i in piece], best[-1] - second[-1]


def split_segments(text: str) -> list[str]:
    """The segments of a text with a space before it, as ``SEGMENT`` finds them; none of an empty text."""
    if not text:
        return []
    text = f" {text}"
    if "  " in text or "\0" in text:
        return SEGMENT.findall(text)
    # Without double spaces a segment starts at every space, which plain splitting finds sooner.
    return list(filter(None, text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")))


class Trie:
    """The pieces as a trie in arrays, to search many segments at once."""

    def __init__(self, table: PieceTable):
        nodes = {prefix: i for i, prefix in enumerate(["", *table.prefixes])}
        keys = np.array([nodes[p[:-1]] * CHARACTERS + ord(p[-1]) for p in table.prefixes], np.int64)
        order = np.argsort(keys)
        self.keys, self.children, self.nowhere = keys[order], order + 1, len(nodes)
        found = [piece or (-1, -math.inf) for piece in [(), *table.prefixes.values(), ()]]
        self.entries = np.array([entry for entry, _ in found], np.int32)
        self.scores = np.array([score for _, score in found])
        self.unknown, self.byte_ids = table.unknown, np.array(table.byte_ids, np.int32)

    def step(self, nodes: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """Each node's child by a character, or ``nowhere``."""
        keys = nodes * CHARACTERS + characters
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.children[at], self.nowhere)

    def best(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """What ``PieceTable.best`` finds for each of ``segments``, which stand longest first.

        Returns their scores, the ids of all in one array, how many ids each has, and the gaps.
        """
        sizes = np.array([len(segment) for segment in segments])
        characters = np.frombuffer("\n".join([*segments, ""]).encode("utf-32-le"), np.uint32).astype(np.int64)
        # A segment has a place before each character and one at its end, where no piece goes on.
        ends = np.cumsum(sizes + 1) - 1
        first = ends - sizes
        characters[ends] = CHARACTERS - 1
        best, second = np.full(len(characters), -math.inf), np.full(len(characters), -math.inf)
        best[first] = 0.0
        last, entries = np.full(len(characters), -1), np.full(len(characters), -1, np.int32)
        for start in range(sizes[0]):
            begin = place = first[: np.searchsorted(-sizes, -start)] + start
            nodes, otherwise = np.zeros(len(begin), np.int64), self.unknown
            while True:
                nodes = self.step(nodes, characters[place])
                if otherwise != self.unknown:  # only a single character can be unknown
                    on = np.flatnonzero(nodes != self.nowhere)
                    begin, place, nodes = begin[on], place[on], nodes[on]
                if not len(nodes):
                    break
                place = place + 1
                entry = self.entries[nodes]
                score = np.where(entry < 0, otherwise, self.scores[nodes])
                total, before = best[begin] + score, best[place]
                better = total > before
                second[place] = np.maximum(
                    np.where(better, before, second[place]), np.where(better, second[begin] + score, total)
                )
                won = place[better]
                best[won], last[won], entries[won] = total[better], begin[better], entry[better]
                otherwise = -math.inf
        used, place = np.zeros(len(characters), bool), ends
        while len(place):
            used[place] = True
            place = last[place]
            place = place[last[place] >= 0]
        used = np.flatnonzero(used)
        ids, letters = entries[used], characters[used - 1]
        n_bytes = np.where(ids < 0, 1 + (letters >= 0x80) + (letters >= 0x800) + (letters >= 0x10000), 1)
        unknown = letters[ids < 0].astype(np.uint32).tobytes().decode("utf-32-le").encode()
        ids = np.repeat(ids, n_bytes)
        ids[ids < 0] = self.byte_ids[np.frombuffer(unknown, np.uint8)]
        counts = np.bincount(np.repeat(np.searchsorted(ends, used), n_bytes), minlength=len(segments))
        return best[ends], ids, counts, best[ends] - second[ends]


class Segments(dict):
    """Numbers distinct segments, and keeps each one's best pieces and the library's ids."""

    def __init__(self, table: PieceTable):
        super().__init__()
        self.table = table
        self.texts: list[str] = []
        self.ids, self.counts = array("i"), array("q")
        self.own_ids, self.own_counts = array("i"), array("q")
        self.scores, self.gaps = array("d"), array("d")
        self.line_feed = int(table.library_ids("\n")[-1])
        self.ways: dict[tuple[int, int], list[tuple[float, list[int]]]] = {}

    def n_best(self, code: int, n: int) -> list[tuple[float, list[int]]]:
        """The n best segmentations of a numbered segment, searched once."""
        if (code, n) not in self.ways:
            self.ways[code, n] = self.table.n_best(self.texts[code], n)
        return self.ways[code, n]

    def learn(self, segments: set[str]) -> None:
        """Searches those of ``segments`` that aren't known yet."""
        new = sorted(segments - self.keys(), key=len, reverse=True)
        for segment in new[:LONGEST]:
            score, ids, gap = self.table.best(segment)
            self.ids.extend(ids)
            self.counts.append(len(ids))
            self.scores.append(score)
            self.gaps.append(gap)
        if rest := new[LONGEST:]:
            if self.table.trie is None:
                self.table.trie = Trie(self.table)
            scores, ids, counts, gaps = self.table.trie.best(rest)
            self.ids.frombytes(ids.tobytes())
            self.counts.frombytes(counts.astype(np.int64).tobytes())
            self.scores.frombytes(scores.tobytes())
            self.gaps.frombytes(gaps.tobytes())
        for at in range(0, len(new), PART):
            self._add_own_ids(new[at : at + PART])
        self.update(zip(new, range(len(self.texts), len(self.texts) + len(new))))
        self.texts += new

    def _add_own_ids(self, new: list[str]) -> None:
        """The library's ids, of many segments at once: no piece crosses the line feeds between them."""
        ids = self.table.library_ids("\n" + "\n".join("" if segment == "\n" else segment for segment in new))
        feeds = np.flatnonzero(ids == self.line_feed)
        counts = np.diff(feeds, append=len(ids)) - 1
        if "\n" in new:
            at = new.index("\n")
            ids, counts[at] = np.insert(ids, feeds[at] + 1, -1), 1
        ids = ids[feeds[0] :]
        ids = ids[ids != self.line_feed]
        self.own_ids.frombytes(np.where(ids < 0, self.line_feed, ids).astype(np.int32).tobytes())
        self.own_counts.frombytes(counts.astype(np.int64).tobytes())


def joined(codes: list[np.ndarray], ids: array, counts: array) -> list[np.ndarray]:
    """The ids of each text, whose segments are numbered by ``codes``."""
    ids, counts = np.array(ids, np.int32), np.array(counts)
    starts, texts = np.cumsum(counts) - counts, []
    for own in codes:
        n = counts[own]
        shift = np.repeat(starts[own] - (np.cumsum(n) - n), n)
        texts.append(ids[shift + np.arange(len(shift))])
    return texts


def as_lists(values: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(np.cumsum([0, *map(len, values)]), pa.int32()), pa.array(np.concatenate([np.empty(0, np.int32), *values]))
    )


def other_texts(segments: Segments, codes: np.ndarray, gaps: np.ndarray, n: int) -> list[tuple[float, list]]:
    """The second to n-th best segmentations of a text, as loss of score and changed segments.

    n - 1 segments can be changed alone at the smallest losses, and each of these texts is at
    least as good as any that changes another segment. So only those segments are searched.
    """
    close = np.argpartition(gaps, n - 2)[: n - 1] if len(gaps) >= n else np.arange(len(gaps))
    texts: list[tuple[float, list]] = [(0.0, [])]
    for at in sorted(close.tolist()):
        if gaps[at] == math.inf:
            continue
        ways = segments.n_best(int(codes[at]), n)
        grown = [
            (loss + ways[0][0] - score, changes + [(at, ids)] * (k > 0))
            for loss, changes in texts
            for k, (score, ids) in enumerate(ways)
        ]
        texts = heapq.nsmallest(n, grown, key=lambda x: x[0])
    return texts[1:]


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text", n_best: int = 3) -> DataFrame:
    """Add each whole text's best segmentation into pieces, and the next best ones.

    * ``pieces``: the ids of the segmentation with the highest sum of piece scores, for the
      text with a space before it, as the library encodes it; ``score``: that sum.
    * ``token_ids``: the ids that the tokenizer's library gives, for models trained with it. A BPE
      model merges by rank, so these can differ from the best segmentation.
    * ``alternatives``: the second to ``n_best``-th best, each with its score and the segments
      (numbered from 0, each a word with the spaces before it) that it splits otherwise.

    Each Python process searches a distinct segment once, whatever tasks it runs. Null and empty texts have no pieces, a
    score of 0 and no alternatives. Input columns named like a result are replaced.
    """
    docs = without(docs, ["pieces", "score", "token_ids", "alternatives"])
    table = docs.sparkSession.sparkContext.broadcast(PieceTable.load(model_file))

    @F.arrow_udf(
        "pieces array<int>, score double, token_ids array<int>, "
        "alternatives array<struct<score: double, changes: array<struct<segment: int, pieces: array<int>>>>>"
    )
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parts = (batch.slice(at, PART) for batch in batches for at in range(0, max(1, len(batch)), PART))
        for batch in parts:
            segments = table.value.known_segments()
            texts = [text or "" for text in batch.to_pylist()]
            split = [split_segments(text) for text in texts]
            segments.learn(set().union(*split))
            # Every text as the numbers of its segments.
            coded = [np.fromiter(map(segments.__getitem__, own), np.int64, len(own)) for own in split]
            scores, gaps = np.array(segments.scores), np.array(segments.gaps)
            totals, others = [], []
            for codes in coded:
                totals.append(float(scores[codes].sum()))
                more = other_texts(segments, codes, gaps[codes], n_best) if n_best > 1 else []
                others.append(
                    [
                        {"score": totals[-1] - loss, "changes": [{"segment": i, "pieces": own} for i, own in changes]}
                        for loss, changes in more
                    ]
                )
            own_ids = joined(coded, segments.own_ids, segments.own_counts)
            for i, text in enumerate(texts):
                if MARK in text:  # the library takes it for a space, so that pieces can cross segments
                    own_ids[i] = table.value.library_ids(text)
            columns = [
                as_lists(joined(coded, segments.ids, segments.counts)),
                pa.array(totals, pa.float64()),
                as_lists(own_ids),
                pa.array(others, ALTERNATIVES),
            ]
            yield pa.StructArray.from_arrays(columns, ["pieces", "score", "token_ids", "alternatives"])

    encoded = docs.withColumn("_encoded", encode(F.col(text).cast("string")))
    return encoded.select("*", "_encoded.*").drop("_encoded")


def decode_pieces(pieces: Column, model_file: str) -> Column:
    """The text of a list of piece ids, without the space that encoding put before it; null for null."""
    surface = ",".join(piece.hex() for piece in PieceTable.load(model_file).surface)
    digits = F.transform(pieces, lambda piece: F.get(F.split(F.lit(surface), ","), piece))
    return F.make_valid_utf8(F.substring(F.unhex(F.array_join(digits, "")), 2, 2**31 - 1).cast("string"))
