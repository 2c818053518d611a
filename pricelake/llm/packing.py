"""Pack tokenised documents into as few training sequences as possible.

Pieces of equal length are interchangeable, so the packing is planned over the
count of pieces of each length, a table of at most ``capacity`` rows whatever
the corpus: how many sequences hold which lengths. The plan starts from a
best-fit pass and is improved by a local search that moves and swaps pieces
between underfull sequences. Spark then deals the pieces out to their places.
"""

from __future__ import annotations

import json
import os
import string
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.batches import text_slices
from pricelake.llm.dealing import running_total
from pricelake.llm.shingles import SPACED, Tokens

CACHED_WORDS = 700_000
#: An order to train in is kept to one part in so many.
STRETCHES = 32
#: What the tokenizer always separates from the letters before it; an apostrophe can belong to them.
PUNCTUATION = string.punctuation.replace("'", "")


def best_fit(counts: dict[int, int], capacity: int) -> Counter:
    """Fill sequences largest piece first, each time with the longest piece that still fits.

    Returns how many sequences hold each combination of lengths. Sequences of
    one combination are made together, so the work depends on the number of
    lengths, not of pieces.
    """
    left = {k: v for k, v in counts.items() if v}
    lengths = sorted(left, reverse=True)
    packed: Counter = Counter()
    while lengths:
        space, held = capacity, []
        for length in lengths:
            fit = min(space // length, left[length])
            held += [length] * fit
            space -= length * fit
        times = min(left[k] // n for k, n in Counter(held).items())
        packed[tuple(held)] += times
        for k, n in Counter(held).items():
            left[k] -= n * times
        lengths = [k for k in lengths if left[k]]
    return packed


def fewest(counts: dict[int, int], capacity: int) -> int:
    """No packing has fewer sequences: all ids must fit, and no two pieces of over half a sequence fit together."""
    return max(-(-sum(k * n for k, n in counts.items()) // capacity), sum(n for k, n in counts.items() if 2 * k > capacity))


def exchange(giver: tuple[int, ...], takers: np.ndarray, capacity: int) -> tuple[int, tuple[int, ...], int] | None:
    """What ``giver`` can best hand over: the taker's row, the one or two pieces given and the piece taken back, or 0.

    A row of ``takers`` starts with a sequence's fill and a length it can give
    back. An exchange counts if it leaves a sequence fuller than both were
    before; the best one makes the fullest.
    """
    lengths, held = sorted(set(giver)), Counter(giver)
    options = [(x,) for x in lengths] + [(x, y) for i, x in enumerate(lengths) for y in lengths[i:] if x != y or held[x] > 1]
    more = np.array([sum(o) for o in options])[:, None] - takers[:, 1]
    after = takers[:, 0] + more
    after[(more <= 0) | (after > capacity) | (after <= sum(giver))] = 0
    option, row = divmod(int(after.argmax()), len(takers))
    return (row, options[option], int(takers[row, 1])) if after[option, row] else None


def improve(packed: Counter, capacity: int) -> Counter:
    """Local search: exchanges between underfull sequences that raise the sum of squared fills.

    Works on combinations of lengths, each step on as many sequences of two
    combinations as there are, so it covers all sequences of any corpus. The
    emptiest give first; when one can't give anything, the next one does. The
    search ends when none can, or when no packing could have fewer sequences.
    """
    packed, counts = Counter(packed), Counter()
    for held, times in packed.items():
        counts.update({k: n * times for k, n in Counter(held).items()})
    least, total, moved = fewest(counts, capacity), packed.total(), True
    while moved and total > least:
        moved, packed = False, +packed
        bins = sorted((b for b in packed if sum(b) < capacity), key=lambda b: (sum(b), b))
        rows = np.array([(sum(b), back, n) for n, b in enumerate(bins) for back in sorted({0, *b})]).reshape(-1, 3)
        left = np.array([packed[b] for b in bins])
        place = {b: n for n, b in enumerate(bins)}
        for giver in list(bins):
            while packed[giver] and total > least:
                left[place[giver]] -= 1  # a sequence can't take from itself, but from another of its kind
                takers = rows[left[rows[:, 2]] > 0]
                left[place[giver]] += 1
                found = exchange(giver, takers, capacity) if len(takers) else None
                if not found:
                    break
                row, given, back = found
                taker = bins[takers[row, 2]]
                times = packed[giver] // 2 if taker == giver else min(packed[giver], packed[taker])
                swapped = Counter(given), Counter([back] if back else [])
                for held, out, into in ((giver, *swapped), (taker, *reversed(swapped))):
                    rest = tuple(sorted((Counter(held) - out + into).elements(), reverse=True))
                    packed[held] -= times
                    packed[rest] += times
                    if rest and sum(rest) < capacity and rest not in place:
                        place[rest] = len(bins)
                        bins.append(rest)
                        left = np.append(left, 0)
                        rows = np.concatenate([rows, [(sum(rest), b, place[rest]) for b in sorted({0, *rest})]])
                    for b in (held, rest):
                        if b in place:
                            left[place[b]] = packed[b]
                total -= packed.pop((), 0)
                moved = True
    return +packed


def plan(counts: dict[int, int], capacity: int) -> Counter:
    """How many sequences hold each combination of lengths."""
    return improve(best_fit(counts, capacity), capacity)


def in_stretches(arriving: list[dict[int, int]], capacity: int) -> list[Counter]:
    """Plan stretch after stretch; ``arriving`` counts the pieces of each length in each.

    The emptiest sequences of a stretch, those beyond the fewest it could take
    and one more, are undone, and their pieces go on to the next stretch.
    """
    made, waiting = [], Counter()
    for k, counts in enumerate(arriving, 1):
        waiting.update(counts)
        packed = plan(waiting, capacity)
        spare = packed.total() - fewest(waiting, capacity) + 1 if k < len(arriving) else 0
        waiting = Counter()
        for held in sorted(packed, key=lambda b: (sum(b), b)):
            times = min(spare, packed[held])
            spare -= times
            packed[held] -= times
            waiting.update({n: uses * times for n, uses in Counter(held).items()})
        made.append(+packed)
    return made


def slots(stretches: list[Counter]) -> dict[str, np.ndarray]:
    """The places of the plan's stretches, as runs of pieces of one length in order of their rank.

    A run starts at rank ``rank`` of ``length``; each of its sequences, numbered
    from ``sequence``, holds ``uses`` of them side by side from ``offset`` on.
    """
    rows, ranks, sequence = [], Counter(), 0
    for held, times in (run for packed in stretches for run in sorted(packed.items(), reverse=True)):
        offset = 0
        for length, uses in sorted(Counter(held).items(), reverse=True):
            rows.append((length, ranks[length], sequence, uses, offset))
            ranks[length] += uses * times
            offset += length * uses
        sequence += times
    rows.sort()
    names = ("length", "rank", "sequence", "uses", "offset")
    return dict(zip(names, np.array(rows, dtype=np.int64).reshape(-1, 5).T, strict=True))


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: printable ones stand for themselves."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordEncoder:
    """Encodes whole texts word by word; a word that was seen lately isn't encoded again.

    For byte-level tokenizers that drop white space and letter case and mark
    word ends, so that a text's ids are those of its words one after another.
    Plain lower-case words, nearly all, skip the tokenizer's text handling:
    their merges run in one go over a string of words. Others go through the
    tokenizer itself.
    """

    def __init__(self, tokenizer: str):
        import tiktoken
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use all cores
        self.model = Tokenizer.from_file(tokenizer)
        with open(tokenizer, encoding="utf-8") as file:
            table = json.load(file)["model"]
        mark, letters = table["end_of_word_suffix"], byte_letters()

        def spelled(token: str) -> bytes:
            word = token.removesuffix(mark)
            return bytes(letters[c] for c in word) + b"|" * (token != word)

        merges = [m.split(" ") if isinstance(m, str) else m for m in table["merges"]]
        ranks = {bytes([b]) + b"|": b for b in range(256)}  # a word's last byte takes its end mark first
        ranks |= {spelled(a + b): 256 + i for i, (a, b) in enumerate(merges)}
        ranks |= {bytes([b]): 256 + len(merges) + b for b in range(256)}
        self.merges = tiktoken.Encoding("words", pat_str=r"[^|]+\|", mergeable_ranks=ranks, special_tokens={})
        self.ids = np.zeros(max(ranks.values()) + 1, "<u4")
        self.ends = np.zeros(len(self.ids), dtype=bool)
        for token, number in table["vocab"].items():
            if all(c in letters for c in token.removesuffix(mark)) and spelled(token) in ranks:
                self.ids[ranks[spelled(token)]] = number
                self.ends[ranks[spelled(token)]] = token.endswith(mark)
        self._forget()

    def _forget(self) -> None:
        """Start an empty table of words: sorted hashes, and where their ids are in the pool."""
        self.words, self.starts, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool = np.zeros(0, "<u4")

    def _encode_words(self, words: list[str]) -> dict[str, np.ndarray]:
        """The ids of each word."""
        plain = [w for w in words if w.isalpha() and w.islower() and (w.isascii() or w == w.lower() and is_normalized("NFC", w))]
        found = {}
        if plain:
            ranks = np.array(self.merges.encode_ordinary("|".join(plain) + "|"))
            ids, cuts = self.ids[ranks], [0, *(np.flatnonzero(self.ends[ranks]) + 1).tolist()]
            found = {w: ids[a:b] for w, a, b in zip(plain, cuts[:-1], cuts[1:], strict=True)}
        others = [w for w in words if w not in found]
        for word, got in zip(others, self.model.encode_batch(others, add_special_tokens=False), strict=True):
            found[word] = np.array(got.ids, "<u4")
        return found

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Add words to the table; letters and the punctuation behind them are encoded apart."""
        parts = []
        for word in words:
            core = word.rstrip(PUNCTUATION)
            if core.isalpha() and core.lower().isalpha():  # the mark that lower-casing may add joins the punctuation
                parts += (core.lower() if core.isascii() else core, word[len(core):])
            else:
                parts += (word, "")
        found = self._encode_words(list(set(parts)))
        pieces = [found[p] for p in parts]
        counts = np.fromiter(map(len, pieces), np.int64, len(pieces)).reshape(-1, 2).sum(1)
        starts = len(self.pool) + np.cumsum(counts) - counts
        place = np.searchsorted(self.words, hashes)
        self.words = np.insert(self.words, place, hashes)
        self.starts, self.counts = np.insert(self.starts, place, starts), np.insert(self.counts, place, counts)
        self.pool = np.concatenate([self.pool, *pieces])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self.words) > CACHED_WORDS:
            self._forget()
        tokens = Tokens(texts, SPACED, lower=False)
        hashes, first, word = np.unique(tokens.hashes(), return_index=True, return_inverse=True)
        fresh = np.flatnonzero(~np.isin(hashes, self.words, assume_unique=True))
        data, at = tokens.data.tobytes(), first[fresh]
        self._learn(hashes[fresh], [data[a:b + 1].decode() for a, b in zip(tokens.first[at], tokens.last[at], strict=True)])
        place = np.searchsorted(self.words, hashes)[word]
        counts = self.counts[place]
        ends = np.cumsum(counts)
        ids = self.pool[np.arange(counts.sum()) + np.repeat(self.starts[place] - ends + counts, counts)]
        cuts = np.r_[0, ends][np.cumsum(tokens.counts)]
        return np.split(ids, cuts[:-1])


@lru_cache(maxsize=1)
def word_encoder(tokenizer: str) -> WordEncoder:
    """The worker's encoder: its later tasks know the words of earlier ones."""
    return WordEncoder(tokenizer)


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int, stretch: Column) -> DataFrame:
    """Tokenise whole texts and cut those of more than ``capacity`` ids into pieces.

    Returns ``doc_id, stretch, piece, start, length, ids``, where ids holds the
    piece's ids as little-endian 32-bit integers. ``tokenizer`` is the path of a
    tokenizer file that drops white space, so words can be encoded one by one
    and each frequent word only once.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        for batch in text_slices(batches, "text"):
            rows: list[tuple] = []
            for doc_id, at_stretch, found in zip(batch["doc_id"].to_pylist(), batch["stretch"].to_pylist(),
                                                 encoder.encode(batch["text"]), strict=True):
                ids = found.tobytes() + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, at_stretch, piece, at // 4, len(part) // 4, part))
            columns = list(zip(*rows, strict=True))
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             ["doc_id", "stretch", "piece", "start", "length", "ids"])

    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"),
                             stretch.cast("bigint").alias("stretch"))
    return texts.mapInArrow(encode, "doc_id bigint, stretch bigint, piece int, start bigint, length bigint, ids binary")


def pack_documents(documents: DataFrame, tokenizer: str | None = None, end_id: int = 0, capacity: int = 2048,
                   slot: str | None = None) -> DataFrame:
    """Pack every document's ids, followed by ``end_id``, into sequences of ``capacity`` ids.

    ``documents`` has ``doc_id`` (bigint) and ``text``; other columns are
    ignored and a null text is empty. ``tokenizer`` defaults to
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names. Returns
    ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``, one row
    per piece. Repeated rows are packed as often as they come.

    ``slot`` names a column of numbers that gives the order to
    train in. The documents are cut by slot into STRETCHES about equal parts that
    are packed one after another, so sequence numbers follow the order; only pieces that would leave
    sequences underfull wait for the next part.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    stretch = F.lit(0)
    if slot:
        cuts = documents.approxQuantile(slot, [k / STRETCHES for k in range(1, STRETCHES)], 0.002)
        stretch = sum((F.coalesce(F.col(slot) > cut, F.lit(False)).cast("int") for cut in cuts), stretch)
    pieces = (token_pieces(documents, tokenizer, end_id, capacity, stretch)
              .select("doc_id", "stretch", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    ranked = running_total(pieces, "length", ["doc_id", "piece", "ids_crc32"], F.lit(1), "rank", "stretch")
    arriving: list[dict[int, int]] = [{} for _ in range(STRETCHES if slot else 1)]
    for r in ranked.groupBy("stretch", "length").count().collect():  # at most capacity rows a stretch
        arriving[r["stretch"]][r["length"]] = r["count"]
    places = slots(in_stretches(arriving, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = places["length"].astype(np.float64) * 2.0**40 + places["rank"]
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            run = np.searchsorted(keys, length * 2.0**40 + rank, side="right") - 1
            step = rank - places["rank"][run]
            sequence = places["sequence"][run] + step // places["uses"][run]
            offset = places["offset"][run] + step % places["uses"][run] * length
            kept = [batch[n] for n in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(offset)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return ranked.mapInArrow(place, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
                                    "sequence_id bigint, offset bigint")
