"""Language of a text by cross-parsing against suffix automata.

For each language a suffix automaton holds every substring of some labelled text. A text
is cut greedily into phrases, each the longest match in the automaton. A phrase costs the
bits that name a place in the language's sample or a single byte, so samples of different
sizes compare; the language that needs the fewest bits wins.

Texts are parsed in pieces of a fixed length, all pieces of a batch side by side, so one
long text costs no more per byte than many short ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subtotals.llm import text_bytes

UNKNOWN = "und"
PIECE = 1024
_LETTERS = text_bytes.byte_table(lower_case=True)
_LETTERS[_LETTERS == 0] = 32  # all that is no letter is a space


def suffix_automaton(text: bytes, symbols: np.ndarray) -> np.ndarray:
    """Transitions [state, symbol] of the automaton of all substrings of ``text``; 0 is the
    start, and also stands for no transition, as none leads back to it."""
    links, lengths, moves = [-1], [0], [{}]
    last = 0
    for c in symbols[np.frombuffer(text, np.uint8)].tolist():
        new = len(moves)
        moves.append({})
        lengths.append(lengths[last] + 1)
        links.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = links[p]
        if p >= 0:
            q = moves[p][c]
            if lengths[q] == lengths[p] + 1:
                links[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                lengths.append(lengths[p] + 1)
                links.append(links[q])
                links[q] = links[new] = copy
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = links[p]
        last = new
    table = np.zeros((len(moves), int(symbols.max()) + 1), np.int32)
    for state, m in enumerate(moves):
        table[state, list(m)] = list(m.values())
    return table


class LanguageModel:
    """Automata of several languages, in one table of transitions."""

    def __init__(self, samples: dict[str, bytes]):
        """``samples``: bytes of labelled text by language."""
        self.languages = sorted(samples)
        texts = [_LETTERS[np.frombuffer(samples[x], np.uint8)] for x in self.languages]
        seen = np.unique(np.concatenate(texts)) if texts else np.zeros(0, np.uint8)
        self.symbols = np.zeros(256, np.int32)  # 0: a byte that no sample has
        self.symbols[seen] = np.arange(1, len(seen) + 1)
        bits = np.log2([256 + len(x) for x in texts])
        self.cost = bits / bits.max(initial=1)  # of a phrase, 1 in the largest sample
        tables, at = [], 0
        self.roots = np.zeros(len(texts), np.int32)
        for i, x in enumerate(texts):
            table = suffix_automaton(x.tobytes(), self.symbols)
            if table.shape[1] <= len(seen):
                table = np.pad(table, ((0, 0), (0, len(seen) + 1 - table.shape[1])))
            tables.append(np.where(table > 0, table + at, 0))
            self.roots[i], at = at, at + len(table)
        self.moves = np.concatenate(tables) if tables else np.zeros((1, 1), np.int32)

    def phrases(self, texts: pa.Array) -> np.ndarray:
        """Phrases per byte that each text (rows) needs in each language (columns), by their cost."""
        out = np.zeros((len(texts), len(self.languages)))
        width = self.moves.shape[1]
        moves = self.moves.ravel()
        for row, data, offsets in text_bytes.slices(texts):
            codes = self.symbols[_LETTERS[data]]
            sizes = np.diff(offsets)
            pieces = -(-sizes // PIECE)
            text = np.repeat(np.arange(len(sizes)), pieces)
            nth = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = offsets[text] + nth * PIECE
            length = np.minimum(sizes[text] - nth * PIECE, PIECE)
            order = np.argsort(-length, kind="stable")
            text, start, length = text[order], start[order], length[order]
            roots = np.repeat(self.roots[:, None], len(text), axis=1)
            state, count = roots.copy(), np.ones(roots.shape, np.int32)
            active = np.searchsorted(-length, -np.arange(1, length.max(initial=0) + 1), "right")
            for step, n in enumerate(active.tolist()):
                code = codes[start[:n] + step]
                after = moves[state[:, :n] * width + code]
                cut = after == 0
                count[:, :n] += cut
                state[:, :n] = np.where(cut, moves[roots[:, :n] * width + code], after)
                state[:, :n] = np.maximum(state[:, :n], roots[:, :n])
            for k in range(len(self.languages)):
                out[row : row + len(sizes), k] = np.bincount(text, count[k], len(sizes)) / np.maximum(sizes, 1)
        return out * self.cost

    def predict(self, text: Column) -> Column:
        """Struct of ``lang_pred`` and ``score``. A null text or one without a letter is
        ``und`` with score 0. The score is the winner's share when each language weighs
        two to the power of minus its excess phrases per 100 bytes."""
        model = self

        @F.arrow_udf("struct<lang_pred: string, score: double>")
        def predict(texts: pa.Array) -> pa.Array:
            known = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            if not model.languages:
                known[:] = False
            names = np.full(len(texts), UNKNOWN, object)
            score = np.zeros(len(texts))
            if known.any():
                phrases = model.phrases(texts)[known]
                excess = phrases - phrases.min(axis=1, keepdims=True)
                names[known] = np.array(model.languages, object)[phrases.argmin(axis=1)]
                score[known] = 1 / np.exp2(-100 * excess).sum(axis=1)
            return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score)], ["lang_pred", "score"])

        return predict(text)


def fit(labelled: DataFrame, *, sample_bytes: int = 60_000, max_texts: int = 100) -> LanguageModel:
    """Fit on rows (doc_id, text, lang); null languages and texts are left out.

    Each language learns from at most ``max_texts`` of its texts, in the order of a hash of
    their id, joined and cut at ``sample_bytes`` bytes. The rest of a text longer than a
    tenth of that is only used if the others don't fill the sample.
    """
    first = Window.partitionBy("lang").orderBy(F.xxhash64(F.lit("language"), "doc_id"), "doc_id")
    rows = (
        labelled.where(F.col("lang").isNotNull() & (F.octet_length("text") > 0))
        .select("doc_id", "lang", F.substring("text", 1, sample_bytes).alias("text"))
        .withColumn("nth", F.row_number().over(first))
        .where(F.col("nth") <= max_texts)
        .orderBy("lang", "nth")
        .collect()
    )
    texts: dict[str, list[bytes]] = {}
    for r in rows:
        texts.setdefault(r.lang, []).append(r.text.encode())
    share = max(sample_bytes // 10, 1)
    parts = {k: [*(x[:share] for x in v), *(x[share:] for x in v if len(x) > share)] for k, v in texts.items()}
    return LanguageModel({k: b" ".join(v)[:sample_bytes] for k, v in parts.items()})
