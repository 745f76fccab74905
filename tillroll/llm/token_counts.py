"""Token counts of greedy longest-match word pieces, without building the pieces.

The vocabulary is a trie over code points with failure links: when no longer
piece matches, the link leads to the place in the trie that holds what is left of
the word after the longest pieces were cut off, and tells how many were cut. One
pass over a word's characters so gives its number of pieces. The mark that begins a
word can be a piece of its own. Characters that no piece holds count one token for
each of their UTF-8 bytes if the vocabulary has pieces for bytes; without those, a
word that can't be cut into pieces counts as one unknown token.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEPT_WORDS = 300_000
WORD_MARK = "▁"


class PieceAutomaton:
    """Counts pieces of a word: ``heads`` can begin a word, ``tails`` continue it.

    An empty head is a word's mark alone. With ``spell``, other characters are cut into bytes.
    """

    def __init__(self, heads: Iterable[str], tails: Iterable[str], spell: bool = False):
        heads = list(heads)
        self.spell = spell
        self.next: list[dict[str, int]] = [{}, {}]
        ends = [False, False]
        for root, pieces in ((0, heads), (1, tails)):
            for piece in pieces:
                at = root
                for char in piece:
                    if char not in self.next[at]:
                        self.next[at][char] = len(self.next)
                        self.next.append({})
                        ends.append(False)
                    at = self.next[at][char]
                ends[at] |= bool(piece)
        #: Where to go on when no longer piece matches (-1: the word can't be cut), and pieces cut on the way.
        self.link, self.cut = [-1] * len(self.next), [0] * len(self.next)
        if "" in heads or spell:
            self.link[0], self.cut[0] = 1, 1 if "" in heads else len(WORD_MARK.encode())
        queue = deque((0, 1))
        while queue:
            at = queue.popleft()
            for char, child in self.next[at].items():
                if ends[child]:
                    self.link[child], self.cut[child] = 1, 1
                else:
                    place, cut = self.link[at], self.cut[at]
                    while place >= 0 and char not in self.next[place]:
                        cut += self.cut[place]
                        place = self.link[place]
                    if place >= 0:
                        self.link[child], self.cut[child] = self.next[place][char], cut
                    elif spell:
                        self.link[child], self.cut[child] = 1, cut + len(char.encode())
                queue.append(child)

    def count(self, word: str) -> int:
        """Number of pieces of a word, or 0 if it can't be cut into pieces."""
        step, link, cut = self.next, self.link, self.cut
        at = pieces = 0
        for char in word:
            while char not in step[at]:
                pieces += cut[at]
                at = link[at]
                if at < 0:
                    break
            if at >= 0:
                at = step[at][char]
            elif self.spell:
                at, pieces = 1, pieces + len(char.encode())
            else:
                return 0
        while at != 1:
            pieces += cut[at]
            at = link[at]
            if at < 0:
                return 0
        return pieces


def sentencepiece_vocabulary(model_path: str) -> tuple[list[str], list[str], bool]:
    """Pieces that begin a word (without its mark), pieces that continue it, and whether bytes have pieces, from a sentencepiece model file."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    plain = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    pieces = [model.id_to_piece(i) for i in plain]
    return [x[1:] for x in pieces if x[0] == WORD_MARK], pieces, any(map(model.is_byte, range(model.get_piece_size())))


def token_counts(automaton: PieceAutomaton, text: str) -> Column:
    """Struct of a text's words, tokens and unknown words; all 0 for NULL. Words lie between white space."""
    known: dict[str, int] = {}

    @F.arrow_udf("n_words long, n_tokens long, n_unknown long")
    def count(column: pa.Array) -> pa.Array:
        words, tokens, unknown = [], [], []
        for value in column:
            own = (value.as_py() or "").split()
            for word in set(own).difference(known):
                if len(known) >= KEPT_WORDS:
                    break
                known[word] = automaton.count(word)
            counts = [known[x] if x in known else automaton.count(x) for x in own]
            missing = counts.count(0)
            words.append(len(own))
            tokens.append(sum(counts) + missing)
            unknown.append(missing)
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (words, tokens, unknown)], ["n_words", "n_tokens", "n_unknown"])

    return count(text)


def document_token_counts(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Words, word-piece tokens and unknown words of every document.

    ``model_path`` is a sentencepiece model; by default the one in the folder TOKENIZER_DIR names.
    """
    import os

    automaton = PieceAutomaton(*sentencepiece_vocabulary(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return docs.select("doc_id", token_counts(automaton, "text").alias("counts")).select("doc_id", "counts.*")
