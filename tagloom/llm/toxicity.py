"""Toxic documents: a learnt lexicon, matched by a Levenshtein automaton over its trie, and the context of each match."""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.common import documents, fold_shifted, id_checksum, let, sample_evenly, written
from tagloom.sources.tables import read_table

WORD = re.compile(r"[^\W_]+")
#: Letters of a term that any ending may follow; a shorter term must be the whole word.
STEM_LENGTHS = range(4, 17)
#: A misspelt term has at least so many letters; shorter ones have too many neighbours.
FUZZY_LETTERS = 5
#: What a match that is quoted or reported weighs against one that isn't.
QUOTED_WEIGHT = 0.25
QUOTED = re.compile(r"\"[^\"\n]+\"|“[^”\n]+”|«[^»\n]+»|„[^“”\n]+[“”]")
#: Words to each side of a match that tell whether its sentence reports an insult.
WINDOW = 8
SENTENCE_END = re.compile(r"[.!?\n]")
#: Words by which a sentence reports what somebody else said or wrote, in English, German, French and Spanish.
REPORTING = frozenset("""
    called calls calling said says saying wrote writes shouted yelled insulted insult insults slur slurs quote quoted quotes reported reportedly
    nannte nennt genannt sagte sagt schrieb schreibt rief beschimpfte beleidigte beleidigung zitat zitierte
    appelé appelée traité traitée dit écrit écrivait crié insulté insulte injure citation
    llamó llamado dijo dice escribió gritó insultó insulto cita citó
""".split())
#: A word like these right before a match makes it an insult to the reader, whatever the sentence reports.
ADDRESS = frozenset("you your u ya du dein deine ihr euer tu ton ta vous votre tú usted ustedes".split())
CACHED_WORDS = 1_000_000
#: Labelled texts to learn from, for each label.
PER_LABEL = 4000
#: What is left of the chance that a text is clean after a match of weight 1.
CLEAN_LEFT = 0.3
#: What a misspelt term weighs as long as no labelled text tells, and how many texts that assumption counts for.
FUZZY_WEIGHT, FUZZY_TEXTS = 0.45, 10
#: How many terms may be expected that only chance has put into toxic texts alone.
CHANCE_TERMS = 0.05


class LexiconAutomaton:
    """The intersection of a lexicon's trie with the Levenshtein automaton of one edit, made deterministic as it is used.

    A state is a set of (trie node, edits so far). ``match`` gives 0 if the word starts with a term or is a short one, 1 if
    the whole word is one edit from a term and has its first letter, else None.
    """

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.depth = [0]
        self.ends: set[int] = set()
        self.short = {t for t in terms if len(t) < STEM_LENGTHS[0]}
        for term in terms:
            if term in self.short:
                continue
            node = 0
            for c in term:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.depth.append(self.depth[node] + 1)
                node = self.children[node][c]
            self.ends.add(node)
        self.start = frozenset({(0, 0)})
        self.moves: dict[tuple[frozenset, str], frozenset] = {}

    def step(self, state: frozenset, c: str) -> frozenset:
        after = set()
        for node, edits in state:
            if c in self.children[node]:
                after.add((self.children[node][c], edits))
            if node and not edits:
                after.add((node, 1))  # a letter too many
                for child in self.children[node].values():
                    after.add((child, 1))  # another letter
                    if c in self.children[child]:
                        after.add((self.children[child][c], 1))  # a letter left out
        return frozenset(after)

    def match(self, word: str) -> int | None:
        if word in self.short:
            return 0
        state = self.start
        for c in word:
            after = self.moves.get((state, c))
            if after is None:
                after = self.moves[state, c] = self.step(state, c)
            if not after:
                return None
            if any(not edits and node in self.ends for node, edits in after):
                return 0
            state = after
        left_out = {child for node, edits in state if not edits and node for child in self.children[node].values()}
        near = {node for node, edits in state if edits} | left_out
        return 1 if any(n in self.ends and self.depth[n] >= FUZZY_LETTERS for n in near) else None


def is_reported(text: str, first: int, match: re.Match) -> bool:
    """Whether the match's sentence, from ``first`` on and up to WINDOW words behind it, reports an insult instead of being one."""
    left = WORD.findall(SENTENCE_END.split(text[first : match.start()])[-1])
    if left and left[-1] in ADDRESS:
        return False
    last = max((m.end() for m in islice(WORD.finditer(text, match.end()), WINDOW)), default=match.end())
    right = WORD.findall(SENTENCE_END.split(text[match.end() : last])[0])
    return not REPORTING.isdisjoint(left + right)


class ToxicityModel:
    """Terms (word stems) and what a misspelt one weighs; ``known`` are words near a term that clean texts use."""

    def __init__(self, terms: list[str], known: set[str], fuzzy_weight: float):
        self.terms, self.known, self.fuzzy_weight = terms, known, fuzzy_weight
        self.automaton = LexiconAutomaton(terms)
        self.words: dict[str, float] = {}

    def weight(self, word: str) -> float:
        found = self.words.get(word)
        if found is None:
            if len(self.words) >= CACHED_WORDS:
                self.words.clear()
            edits = self.automaton.match(word)
            found = 0.0 if edits is None or edits and word in self.known else self.fuzzy_weight if edits else 1.0
            self.words[word] = found
        return found

    def score(self, text: str | None) -> tuple[float, int]:
        """A score from 0 to 1, and the number of matches. Quoted and reported matches weigh less: a report of abuse isn't abuse."""
        lower = (text or "").lower()
        if not any(self.weight(w) for w in set(WORD.findall(lower))):
            return 0.0, 0
        quotes = [m.span() for m in QUOTED.finditer(lower)]
        total, count, q, before = 0.0, 0, 0, deque(maxlen=WINDOW)
        for m in WORD.finditer(lower):
            if w := self.words.get(m.group()) or self.weight(m.group()):
                while q < len(quotes) and quotes[q][1] <= m.start():
                    q += 1
                quoted = q < len(quotes) and quotes[q][0] <= m.start()
                total += w * (QUOTED_WEIGHT if quoted or is_reported(lower, before[0] if before else m.start(), m) else 1.0)
                count += 1
            before.append(m.start())
        return 1 - CLEAN_LEFT**total, count


def learn_lexicon(labelled: DataFrame, min_precision: float = 0.95, min_share: float = 0.01) -> tuple[list[str], int]:
    """Word stems that mark toxic texts, from (text, toxic) rows, and the number of distinct toxic texts.

    Near copies count once: of the texts with the same smallest hash of a five-word run, one stays. A stem needs
    ``min_share`` of the toxic texts (3 at least), more of them than chance would give to any of the stems tried, and
    ``min_precision``. It is
    lengthened as long as one continuation keeps nine tenths of its texts, so a term is no shorter than it must be. Words
    too short for a stem are terms as they are.
    """
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    runs = let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: fold_shifted(h, (0, 1, 2, 3, 4)))
    apart = labelled.withColumn("nearest", F.coalesce(F.array_min(runs), F.lit(0))).dropDuplicates(["toxic", "nearest"])

    def stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                found[toxic].update({w[:k] for w in set(WORD.findall(text.lower())) for k in (STEM_LENGTHS if len(w) >= STEM_LENGTHS[0] else [len(w)]) if k <= len(w)})
                found[toxic][""] += 1
        for toxic, c in found.items():
            yield pa.RecordBatch.from_arrays([pa.array(c.keys(), pa.string()), pa.array([toxic] * len(c), pa.int32()), pa.array(c.values(), pa.int64())],
                                             ["stem", "toxic", "texts"])

    counts = written(apart.select("text", "toxic").mapInArrow(stems, "stem string, toxic int, texts bigint").groupBy("stem").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("texts")).otherwise(0)).alias("bad"),
        F.sum(F.when(F.col("toxic") == 0, F.col("texts")).otherwise(0)).alias("good")), "stem-counts")
    precise = (F.col("bad") >= 3) & (F.col("bad") >= min_precision * (F.col("bad") + F.col("good")))
    bad = {r["stem"]: (r["bad"], r["good"]) for r in counts.where(precise | (F.col("stem") == "")).collect()}
    texts, clean = bad.pop("", (0, 0))
    least = max(3, min_share * texts)
    if texts and clean:
        tried = counts.where(F.col("bad") + F.col("good") >= 3).count()
        least = max(least, math.log(max(1, tried) / CHANCE_TERMS) / math.log((texts + clean) / texts))
    longer = Counter()
    for stem, (n, _) in bad.items():
        if len(stem) > STEM_LENGTHS[0]:
            longer[stem[:-1]] = max(longer[stem[:-1]], n)
    terms = [s for s, (n, good) in bad.items()
             if n >= least and longer[s] < 0.9 * n and n / (n + good + 0.1) >= min_precision]
    # a stem whose own stem is a term adds nothing
    return sorted(t for t in terms if not any(t[:k] in terms for k in range(STEM_LENGTHS[0], len(t)))), texts


def learn_fuzzy_weight(found: list[tuple[list[str], int, bool]]) -> float:
    """What a misspelt term weighs, from texts that hold one: (its words near a term, toxic, whether a term stands there as well).

    Only texts without a properly spelt term tell. The weight makes the score of a single match the share of toxic ones
    among them. A word that another clean text uses doesn't count, as it won't match either.
    """
    clean = Counter(w for near, toxic, _ in found if not toxic for w in near)
    alone = [toxic for near, toxic, plain in found if not plain and any(clean[w] == (0 if toxic else 1) for w in near)]
    share = (sum(alone) + FUZZY_TEXTS * (1 - CLEAN_LEFT**FUZZY_WEIGHT)) / (len(alone) + FUZZY_TEXTS)
    return min(1.0, math.log(1 - share) / math.log(CLEAN_LEFT))


def fit_toxicity(labelled: DataFrame, per_label: int = PER_LABEL) -> ToxicityModel:
    """Learn from about ``per_label`` toxic and as many clean rows (doc_id, text, toxic)."""
    rows = labelled.where(F.col("text").isNotNull() & F.col("toxic").isin(0, 1)).select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
    rows = sample_evenly(rows, "toxic", per_label)
    terms, _ = learn_lexicon(rows)
    automaton = LexiconAutomaton(terms)

    def misspelt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                edits = {w: automaton.match(w) for w in set(WORD.findall(text.lower()))}
                if near := [w for w, e in edits.items() if e == 1]:
                    found.append((near, toxic, any(e == 0 for e in edits.values())))
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.list_(pa.string())), pa.array([f[1] for f in found], pa.int32()),
                                              pa.array([f[2] for f in found], pa.bool_())], ["near", "toxic", "plain"])

    found = [tuple(r) for r in rows.mapInArrow(misspelt, "near array<string>, toxic int, plain boolean").collect()]
    known = {w for near, toxic, _ in found if not toxic for w in near}
    return ToxicityModel(terms, known, learn_fuzzy_weight(found))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score, predicted and number of matches of every row, from its whole text; null and empty texts score 0."""
    shared = docs.sparkSession.sparkContext.broadcast((model.terms, model.known, model.fuzzy_weight))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ToxicityModel(*shared.value)
        for batch in batches:
            found = [own.score(t) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([f[0] for f in found], pa.float64()), pa.array([int(f[0] >= 0.5) for f in found], pa.int32()),
                 pa.array([f[1] for f in found], pa.int64())], ["doc_id", "score", "predicted", "n_matches"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double, predicted int, n_matches bigint")


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> DataFrame:
    """(doc_id, text, toxic) of about ``per_label`` documents of each label: chosen by their labels, so that only their texts are moved."""
    chosen = sample_evenly(labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic"), "toxic", per_label)
    return written(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled-texts")


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled four fifths of the documents that aren't held out."""
    docs = documents(spark, root)
    labels = read_table(spark, root, "labels").where(id_checksum() % 5 != 0)
    model = fit_toxicity(labelled_sample(docs, labels))
    return score_documents(docs, model).select("doc_id", (id_checksum() % 5 == 0).alias("held_out"), "score", "predicted", "n_matches")
