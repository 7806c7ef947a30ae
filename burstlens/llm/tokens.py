"""Count the tokens of texts without building the tokens.

A unigram tokenizer cuts a text into the vocabulary pieces with the best total
score.  For a count, the search only needs to carry the best score and its
number of pieces, and parts that no piece connects can be counted apart.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from burstlens.llm.common import text_chunks
from burstlens.session import ship_code

#: Stands for a space; every text begins with one.
SPACE = "▁"
#: How much worse than the worst piece a character outside the vocabulary scores.
UNKNOWN_PENALTY = 10.0
#: Distinct words whose counts a task remembers before it starts anew.
REMEMBERED_WORDS = 1_000_000
#: Characters of the longest word whose count is remembered.
REMEMBERED_LENGTH = 100


def read_pieces(path: str) -> list[tuple[str, float]]:
    """The pieces of a SentencePiece vocabulary file that can stand in a text, with log probabilities.

    Files of unigram models hold them.  Other files only rank their pieces;
    there a piece's probability follows from its rank by Zipf's law.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special = (model.is_control, model.is_unknown, model.is_unused, model.is_byte)
    numbers = [k for k in range(model.get_piece_size()) if not any(test(k) for test in special)]
    scores = [model.get_score(k) for k in numbers]
    if all(score == round(score) for score in scores):
        total = math.log(sum(1 / (rank + 2.7) for rank in range(len(numbers))))
        scores = [-math.log(rank + 2.7) - total for rank in range(len(numbers))]
    return [(model.id_to_piece(k), score) for k, score in zip(numbers, scores, strict=True)]


class PieceCounts(dict):
    """How many pieces each word takes, worked out when first asked for.

    A word is a part of a text that no piece connects with the next, as a rule
    a run of spaces and what follows up to the next space.
    Of segmentations with equal scores, the one whose last piece is longest
    wins, at every place of the text.  A character outside the vocabulary
    counts one piece for each of its UTF-8 bytes, or, without
    ``byte_pieces``, one together with its unknown neighbours.
    """

    def __init__(self, pieces: Sequence[tuple[str, float]], byte_pieces: bool = True):
        super().__init__()
        self.matches = ahocorasick.Automaton()
        for piece, score in pieces:
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.unknown = min((score for _, score in pieces), default=0.0) - UNKNOWN_PENALTY
        self.byte_pieces = byte_pieces
        # Pieces may go on with a space after these characters, so words do too.
        joined = {before for piece, _ in pieces for before in re.findall(f"([^{SPACE}]){SPACE}", piece)}
        word = f"{SPACE}+[^{SPACE}]*"
        if joined:
            word += f"(?:(?<=[{re.escape(''.join(sorted(joined)))}]){word})*"
        if not byte_pieces and SPACE not in self.matches:
            word = ".+"  # an unknown space counts together with unknown neighbours on both sides
        self.find_words = re.compile(word, re.DOTALL).findall

    def of_text(self, text: str | None) -> int:
        """The tokens of a whole text (null and empty: 0)."""
        if not text:
            return 0
        return sum(map(self.__getitem__, self.find_words(SPACE + text.replace(" ", SPACE).removeprefix(SPACE))))

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        best, count, after_unknown = [0.0], [0], [False]
        found = self.matches.iter(word) if len(self.matches) else iter(())
        end, match = next(found, (-1, None))
        for at, character in enumerate(word):
            top, pieces, known = -math.inf, 0, False
            while end == at:  # longest first, so ties stay with the longest
                length, score = match
                total = score + best[at + 1 - length]
                if total > top:
                    top, pieces = total, count[at + 1 - length] + 1
                known = known or length == 1
                end, match = next(found, (-1, None))
            is_unknown = not known and self.unknown + best[at] > top
            if is_unknown:
                top = self.unknown + best[at]
                pieces = count[at] + (len(character.encode()) if self.byte_pieces else not after_unknown[at])
            best.append(top)
            count.append(pieces)
            after_unknown.append(is_unknown)
        if len(word) <= REMEMBERED_LENGTH:
            self[word] = count[-1]
        return count[-1]


def count_tokens(docs: DataFrame, pieces: Sequence[tuple[str, float]], byte_pieces: bool = True) -> DataFrame:
    """``doc_id`` and ``n_tokens``, the tokens of the whole text (null and empty: 0)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = PieceCounts(pieces, byte_pieces)
        for chunk in text_chunks(batches):
            found = [counts.of_text(text.as_py()) for text in chunk.column("text")]
            yield pa.RecordBatch.from_arrays(
                [chunk.column("doc_id"), pa.array(found, pa.int64())], ["doc_id", "n_tokens"]
            )

    ship_code()
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long")
