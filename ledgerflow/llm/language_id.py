"""Language identification by unigram pieces, summed over all segmentations of a word."""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.llm.common import byte_strings, fold_of, portions, table
from ledgerflow.sources.tables import read_table

VOCABULARY = "piece_bpe_32k.model"
FOLDS, HELD_FOLD = 4, 2
SAMPLE_DOCS = 1_000     # labelled documents per language, in expectation, from which piece probabilities are learnt
SMOOTHING = 0.05        # added to every piece's count
RESCALE = 32            # bytes after which running sums are rescaled
SCORED_BYTES = 4 << 20   # text scored at once, unless one text is longer
KNOWN_WORDS = 300_000   # words whose scores a task keeps
UNDETERMINED = "und"


@functools.cache
def pieces(model: bytes) -> dict[bytes, int]:
    """Ids of the vocabulary's pieces as bytes, a word start being a space; every single byte is a piece."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    found = {bytes([b]): b for b in range(256)}
    for i in range(processor.get_piece_size()):
        if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i)):
            piece = processor.id_to_piece(i).replace("▁", " ").encode()
            if len(piece) > 1:
                found.setdefault(piece, len(found))
    return found


def piece_counts(words: dict[str, int], model: bytes) -> np.ndarray:
    """How often each piece occurs when the vocabulary's own tokenizer splits the counted ``words``."""
    known = pieces(model)
    counts = np.zeros(len(known))
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    split = processor.encode(list(words), out_type=str, num_threads=1)
    for parts, n in zip(split, words.values()):
        for part in parts:
            piece = part.replace("▁", " ").encode()
            for unit in [piece] if piece in known else [bytes([b]) for b in piece]:
                counts[known[unit]] += n
    return counts


class PieceModel:
    """Per-language piece probabilities, laid out as a byte trie."""

    def __init__(self, languages: list[str], priors: np.ndarray, counts: np.ndarray, known: dict[bytes, int]):
        """``counts``: a row for each language, a column for each piece of ``known``."""
        self.languages, self.priors = languages, np.log(priors / priors.sum())
        smooth = counts + SMOOTHING
        chances = smooth / smooth.sum(1, keepdims=True)
        nodes = {b"": 0}
        for piece, i in known.items():
            if len(piece) == 1 or counts[:, i].any():       # a piece never seen says nothing about the language
                for end in range(1, len(piece) + 1):
                    nodes.setdefault(piece[:end], len(nodes))
        self.dead, self.longest = len(nodes), max(map(len, nodes))
        self.next = np.full((len(nodes) + 1, 256), self.dead, np.int32)
        self.chance = np.zeros((len(nodes) + 1, len(languages)))
        for piece, node in nodes.items():
            if piece:
                self.next[nodes[piece[:-1]], piece[-1]] = node
                if piece in known:
                    self.chance[node] = chances[:, known[piece]]
        self.scores: dict[bytes, int] = {}
        self.table = np.zeros((0, len(languages)))

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """Log probability of each word in each language: the forward sums over all its segmentations."""
        out = np.zeros((len(words), len(self.languages)))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(lengths, kind="stable")
        at = 0
        while at < len(order):
            end = np.searchsorted(lengths[order], lengths[order[at]], "right")
            end = min(end, at + max(1, (1 << 20) // max(1, int(lengths[order[at]]))))
            rows = order[at:end]
            out[rows] = self.forward(np.frombuffer(b"".join(words[i] for i in rows), np.uint8).reshape(len(rows), -1))
            at = end
        return out

    def forward(self, text: np.ndarray) -> np.ndarray:
        """The same for words of one length, a row of bytes each."""
        n, length = text.shape
        ring = min(self.longest, length) + 1
        ahead = np.zeros((ring, n, len(self.languages)))    # sums at this byte and the next ones
        ahead[0] = 1
        logs = np.zeros((n, len(self.languages)))
        for start in range(length):
            node, alive = np.zeros(n, np.int32), np.arange(n)
            for size in range(1, min(self.longest, length - start) + 1):
                node = self.next[node, text[alive, start + size - 1]]
                on = node != self.dead
                node, alive = node[on], alive[on]
                if not len(alive):
                    break
                ahead[(start + size) % ring, alive] += ahead[start % ring, alive] * self.chance[node]
            ahead[start % ring] = 0
            if start % RESCALE == RESCALE - 1:
                top = ahead.max(0)
                logs += np.log(top)
                ahead /= top
        return logs + np.log(ahead[length % ring])

    def predict(self, texts: list[bytes]) -> list[tuple[str, float]]:
        """The likeliest language of each text and its posterior probability."""
        words = [text.decode("utf-8", "replace").lower().encode().split() for text in texts]
        met = set().union(*words)
        new = list(met - self.scores.keys())
        if len(self.scores) + len(new) > KNOWN_WORDS:
            self.scores, self.table, new = {}, self.table[:0], list(met)
        self.scores |= zip(new, range(len(self.table), len(self.table) + len(new)))
        self.table = np.concatenate([self.table, self.word_scores([b" " + w for w in new])])
        found = []
        for own in words:
            rows = np.fromiter(map(self.scores.__getitem__, own), np.int64, len(own))
            total = self.priors + self.table[rows].sum(0)
            chance = np.exp(total - total.max())
            best = int(chance.argmax())
            found.append((self.languages[best], float(chance[best] / chance.sum())))
        return found


def fit(docs: DataFrame, model: bytes) -> PieceModel | None:
    """Learn from the text and the label of rows outside the held-out fold; None if no such row has a label.

    Each language contributes about ``SAMPLE_DOCS`` documents, chosen by a hash of the text, which bounds the
    word counts that one task turns into piece counts. The shares of the languages are those of all rows.
    """
    labelled = docs.where((fold_of(F.col("doc_id"), FOLDS) != HELD_FOLD) & F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, SAMPLE_DOCS / n))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)
    words = (labelled.where(draw < share[F.col("lang")])
             .select("lang", F.explode(F.split(F.lower(F.trim("text")), r"\s+")).alias("word"))
             .groupBy("lang", "word").count())

    def counted(key, rows):
        counts = piece_counts(dict(zip(rows["word"].to_pylist(), rows["count"].to_pylist())), model)
        return table([(key[0].as_py(), counts.tolist())], {"lang": pa.string(), "counts": pa.list_(pa.float64())})

    found = {r["lang"]: r["counts"] for r in words.groupBy("lang").applyInArrow(
        counted, "lang string, counts array<double>").collect()}
    known = pieces(model)
    languages = sorted(sizes)
    counts = np.array([found.get(x) or np.zeros(len(known)) for x in languages])
    return PieceModel(languages, np.array([sizes[x] for x in languages], float), counts, known)


def with_languages(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``row, lang_pred, score``: every row of ``docs`` whole, with the language of its text.

    ``score`` is the posterior probability of ``lang_pred``. A null text, one without a letter, and every text when
    no labelled row exists get ``und`` with score 0. A prediction depends on the text alone; whole texts are
    scored, and a word of any length is summed over all its segmentations.
    """
    with open(vocabulary, "rb") as f:
        content = f.read()
    model = docs.sparkSession.sparkContext.broadcast(fit(docs, content))

    def predicted(batches):
        for batch in batches:
            texts = byte_strings(pc.struct_field(batch["row"], "text"))
            found = [(UNDETERMINED, 0.0)] * len(texts)
            lettered = [i for i, ok in enumerate(batch["lettered"].to_pylist()) if ok and model.value]
            for part in portions(lettered, [len(texts[i]) for i in lettered], SCORED_BYTES):
                for i, result in zip(part, model.value.predict([texts[i] for i in part])):
                    found[i] = result
            yield pa.record_batch({"row": batch["row"], "lang_pred": pa.array([x for x, _ in found], pa.string()),
                                   "score": pa.array([x for _, x in found], pa.float64())})

    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    return rows.mapInArrow(predicted, StructType([rows.schema["row"]]).add("lang_pred", "string").add("score", "double"))


def identify_languages(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every row of ``docs``; see ``with_languages``.

    ``held_out`` marks rows from which the model never learns.
    """
    return (with_languages(docs.select("doc_id", "text", "lang"), vocabulary)
            .select("row.doc_id", (fold_of(F.col("row.doc_id"), FOLDS) == HELD_FOLD).alias("held_out"),
                    "lang_pred", "score"))


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every stored document."""
    return identify_languages(read_table(spark, tables_dir, "documents"), vocabulary_path())
