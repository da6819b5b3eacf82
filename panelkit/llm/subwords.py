"""SentencePiece tokens: byte-pair encoding of whole texts, and decoding back to text.

Works with byte-pair models that keep the text as it is (identity normalisation), put a blank before it and
fall back to bytes. Only the vocabulary is read from the model file, on the driver; tasks get it as arrays.
Encoding runs on flat arrays of symbols:

- Texts are cut before every run of blanks. No piece reaches over such a cut, so each distinct word of a
  batch is encoded once.
- In every round, each word finds the smallest rank among its pairs of neighbours and merges all pairs of
  that rank at once, from the left where they overlap. Words without a pair that forms a piece are done and
  leave the arrays.
- Some pieces can grow at once into a piece of a smaller or equal rank. Merging all their pairs together
  could then differ from one merge at a time, so only those that are far apart merge in the same round.

Token ids are packed as little-endian unsigned 32-bit integers, the layout of training files.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType

from panelkit.llm.columns import with_column
from panelkit.llm.wordhash import spread

BLANK = "▁"
# What the library writes for the unknown piece.
UNKNOWN_TEXT = " ⁇ "


def _find(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where ``keys`` stand in the sorted ``table``; -1 for those not in it."""
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1)


class Vocabulary:
    """The pieces of a model as arrays. Symbols are piece ids; characters that are no piece get ids above."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        probe = "  Ａ  é\t\x00 "
        if model.decode(model.encode(probe)) != probe or not model.encode("a", out_type=str)[0].startswith(BLANK):
            raise ValueError(f"{model_file}: only models that keep texts as they are, after a blank, are supported")
        self.size = model.vocab_size()
        self.begin, self.end = model.bos_id(), model.eos_id()
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int64)
        normal = [i for i in range(self.size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        scores = {model.id_to_piece(i): model.get_score(i) for i in normal}
        ids = {model.id_to_piece(i): i for i in normal}
        if any(a != BLANK == b for p in ids for a, b in zip(p, p[1:])):
            raise ValueError(f"{model_file}: pieces that reach over a blank are not supported")
        self._keep_texts(ids, model.unk_id())
        self._keep_blanks(ids, scores)
        self._keep_pairs(ids, scores)

    def _keep_texts(self, ids: dict[str, int], unknown: int) -> None:
        texts = [b""] * self.size
        for piece, i in ids.items():
            texts[i] = piece.replace(BLANK, " ").encode()
        for b, i in enumerate(self.byte_ids.tolist()):
            texts[i] = bytes([b])
        texts[unknown] = UNKNOWN_TEXT.encode()
        self.text_lengths = np.array([len(t) for t in texts])
        self.text_starts = np.cumsum(self.text_lengths) - self.text_lengths
        self.texts = np.frombuffer(b"".join(texts), np.uint8)
        self.after_blank = np.zeros(self.size, dtype=bool)
        self.after_blank[[i for p, i in ids.items() if p.startswith(BLANK)]] = True

    def _keep_blanks(self, ids: dict[str, int], scores: dict[str, float]) -> None:
        """Pieces of several blanks may all share the lowest score. They then form after all others, each run
        of blanks from its left end, and are taken out of ``ids``: ``blank_runs[n]`` has the pieces of n blanks."""
        runs = {len(p): i for p, i in ids.items() if not p.strip(BLANK)}
        self.blank, self.blank_runs = runs[1], []
        several = [BLANK * n for n in runs if n > 1]
        if len(several) < 2 or any(scores[p] > min(scores.values()) for p in several):
            return
        for n in range(max(runs) + 1):
            parts = [1] * n
            while (at := next((k for k, pair in enumerate(zip(parts, parts[1:])) if sum(pair) in runs), None)) is not None:
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self.blank_runs.append(np.array([runs[k] for k in parts], dtype=np.int64))
        for p in several:
            del ids[p]

    def _keep_pairs(self, ids: dict[str, int], scores: dict[str, float]) -> None:
        """Pairs of symbols that form a piece, its rank and its symbol."""
        symbols = dict(ids)
        for c in sorted({c for p in ids for c in p} - set(ids)):
            symbols[c] = self.size + len(symbols) - len(ids)
        self.other = self.size + len(symbols) - len(ids)  # any character that no piece has
        self.base = self.other + 1
        characters = sorted(c for c in symbols if len(c) == 1)
        self.characters = np.array([ord(c) for c in characters])
        self.character_symbols = np.array([symbols[c] for c in characters])
        self.neighbours = np.array(sorted({symbols[a] * self.base + symbols[b] for p in ids for a, b in zip(p, p[1:])}))
        ranks = {score: r for r, score in enumerate(sorted(set(scores.values()), reverse=True))}
        pairs = []
        self.restless = np.zeros(len(ranks), dtype=bool)
        for piece, i in ids.items():
            for cut in range(1, len(piece)):
                halves = piece[:cut], piece[cut:]
                if all(h in symbols for h in halves):
                    pairs.append((symbols[halves[0]] * self.base + symbols[halves[1]], ranks[scores[piece]], i))
                    for h in halves:
                        if len(h) > 1 and scores[h] <= scores[piece]:
                            self.restless[ranks[scores[h]]] = True
        self.pairs, self.ranks, self.merged = map(np.array, zip(*sorted(pairs)))
        self.ranks = np.append(self.ranks, len(ranks))  # place -1: no piece
        self.reach = 2 * max(map(len, ids))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and how many each has. Null texts are empty."""
        texts = pc.replace_substring(pc.fill_null(texts, "").cast(pa.large_string()), BLANK, " ")
        blank, nothing = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
        texts = pc.if_else(pc.equal(texts, nothing), texts, pc.binary_join_element_wise(blank, texts, nothing))
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        if not len(texts) or offsets[0] == offsets[-1]:
            return self._framed(np.empty(0, np.int64), np.zeros(len(texts), np.int64))
        blank = np.frombuffer(texts.buffers()[2], np.uint8)[: offsets[-1]] == 0x20
        begins = blank.copy()
        begins[1:] &= ~blank[:-1]
        begins[offsets[:-1][offsets[:-1] < offsets[-1]]] = True
        begins[: offsets[0]] = False
        cuts = np.append(np.flatnonzero(begins), offsets[-1])
        words = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), texts.buffers()[2]).dictionary_encode()
        ids, counts = self._encode_words(words.dictionary)
        starts = np.cumsum(counts) - counts
        used = words.indices.to_numpy()
        ends = np.append(0, np.cumsum(counts[used]))
        bounds = ends[np.searchsorted(cuts, offsets)]
        return self._framed(ids[spread(starts[used], counts[used])], np.diff(bounds))

    def _framed(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``ids`` with each text's begin and end."""
        ends = np.cumsum(counts + 2)
        out = np.empty(len(ids) + 2 * len(counts), np.uint32)
        out[ends - counts - 2], out[ends - 1] = self.begin, self.end
        out[spread(ends - counts - 1, counts)] = ids
        return out, counts + 2

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        codes = np.frombuffer("".join(words.to_pylist()).replace(" ", BLANK).encode("utf-32-le"), np.uint32)
        lengths = pc.utf8_length(words).to_numpy()
        known = _find(self.characters, codes)
        symbols = np.where(known >= 0, self.character_symbols[known], self.other)
        heads = np.zeros(len(codes), dtype=bool)
        heads[np.cumsum(lengths) - lengths] = True
        symbols, places = self._merge(symbols, heads)

        # What each symbol becomes: places in a pool of ids.
        starts, counts, pool = np.arange(len(symbols)), np.ones(len(symbols), np.int64), [symbols]
        spelled = np.flatnonzero(symbols >= self.size)
        letters = codes[places[spelled]]
        counts[spelled] = 1 + (letters > 0x7F) + (letters > 0x7FF) + (letters > 0xFFFF)
        starts[spelled] = len(symbols) + np.cumsum(counts[spelled]) - counts[spelled]
        pool.append(self.byte_ids[np.frombuffer(letters.tobytes().decode("utf-32-le").encode(), np.uint8)])
        if self.blank_runs:
            self._merge_blanks(symbols == self.blank, heads[places], starts, counts, pool)
        owners = np.cumsum(heads)[places] - 1
        return np.concatenate(pool)[spread(starts, counts)], np.bincount(owners, weights=counts, minlength=len(words)).astype(np.int64)

    def _merge_blanks(self, blank: np.ndarray, heads: np.ndarray, starts: np.ndarray, counts: np.ndarray, pool: list) -> None:
        edge = blank & (heads | ~np.append(False, blank[:-1]))
        runs = np.flatnonzero(edge)
        sizes = np.bincount(np.cumsum(edge)[blank] - 1, minlength=len(runs))
        size, longest = sum(map(len, pool)), len(self.blank_runs) - 1
        for at, n in zip(runs[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            ids = np.concatenate([np.repeat(self.blank_runs[longest], n // longest), self.blank_runs[n % longest]])
            pool.append(ids)
            counts[at : at + n] = 0
            starts[at], counts[at] = size, len(ids)
            size += len(ids)

    def _pairs_at(self, symbols: np.ndarray, heads: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The piece that each symbol of ``at`` forms with the next one of its word: a place in ``pairs`` or -1."""
        after = np.minimum(at + 1, len(symbols) - 1)
        found = _find(self.pairs, symbols[at] * self.base + symbols[after])
        return np.where((after > at) & ~heads[after], found, -1)

    def _merge(self, symbols: np.ndarray, heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge rounds over words that start at ``heads``: the final symbols and the place of their first
        character."""
        places = np.arange(len(symbols))
        # A word also ends between characters that no piece has side by side.
        apart = _find(self.neighbours, symbols[:-1] * self.base + symbols[1:]) < 0
        heads = heads | np.append(True, apart)
        pairs = self._pairs_at(symbols, heads, places)
        done = []
        while len(symbols):
            ranks = self.ranks[pairs]
            starts = np.flatnonzero(heads)
            sizes = np.diff(np.append(starts, len(symbols)))
            least = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            live = least < self.ranks[-1]
            if not live.all():
                done.append((symbols[~live], places[~live]))
                symbols, places, heads, pairs, ranks, least = (x[live] for x in (symbols, places, heads, pairs, ranks, least))
                if not len(symbols):
                    break
            hits = np.flatnonzero(ranks == least)
            gaps = np.diff(hits, prepend=-2)
            order = np.arange(len(hits))
            run = np.maximum.accumulate(np.where(gaps > 1, order, 0))
            chosen = (order - run) % 2 == 0
            word = np.cumsum(heads)[hits]
            chosen &= ~self.restless[ranks[hits]] | (np.diff(word, prepend=0) > 0) | (gaps > self.reach)
            hits = hits[chosen]
            symbols[hits] = self.merged[pairs[hits]]
            keep = np.ones(len(symbols), dtype=bool)
            keep[hits + 1] = False
            symbols, places, heads, pairs = symbols[keep], places[keep], heads[keep], pairs[keep]
            hits -= np.arange(len(hits))
            for changed in (hits, hits[hits > 0] - 1):
                pairs[changed] = self._pairs_at(symbols, heads, changed)
        symbols, places = map(np.concatenate, zip(*done))
        order = np.argsort(places)
        return symbols[order], places[order]

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """The texts of token lists that stand one after another in ``ids``."""
        lengths, starts = self.text_lengths[ids], self.text_starts[ids]
        heard = np.flatnonzero(lengths > 0)
        owners = np.repeat(np.arange(len(counts)), counts)[heard]
        firsts = heard[np.diff(owners, prepend=-1) > 0]
        firsts = firsts[self.after_blank[ids[firsts]]]
        lengths[firsts] -= 1
        starts[firsts] += 1
        ends = np.append(0, np.cumsum(lengths))[np.append(0, np.cumsum(counts))]
        data = self.texts[spread(starts, lengths)].tobytes()
        texts = [data[a:b].decode(errors="each_byte") for a, b in zip(ends.tolist(), ends[1:].tolist())]
        return pa.array(texts, pa.string())


def _each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


def _encoding(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    def encode(texts: pa.Array) -> pa.Array:
        ids, counts = vocabulary.encode(texts)
        offsets = np.append(0, np.cumsum(counts * 4)).astype(np.int32)
        return pa.BinaryArray.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])

    return encode


def _decoding(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    def decode(tokens: pa.Array) -> pa.Array:
        codecs.register_error("each_byte", _each_byte)
        tokens = pc.fill_null(tokens, b"")
        ids = np.frombuffer(b"".join(tokens.to_pylist()), "<u4").astype(np.int64)
        return vocabulary.decode(ids, pc.binary_length(tokens).to_numpy() // 4)

    return decode


def encode_texts(docs: DataFrame, model_file: str, text: str = "text", out: str = "tokens") -> DataFrame:
    """``docs`` with the column ``out``: the packed token ids of every whole text, begin and end included.

    They equal what the sentencepiece library gives. Null and empty texts have begin and end alone. Other
    columns stay, except an earlier ``out``.
    """
    return with_column(docs, text, out, BinaryType(), _encoding(Vocabulary(model_file)))


def decode_tokens(docs: DataFrame, model_file: str, tokens: str = "tokens", out: str = "decoded") -> DataFrame:
    """``docs`` with the column ``out``: the text of the packed ids in ``tokens``. Null has the empty text.
    Bytes that are no valid text become U+FFFD each."""
    return with_column(docs, tokens, out, StringType(), _decoding(Vocabulary(model_file)))
