"""Licence families of paragraphs, by a trained classifier that templates confirm.

The words that a paragraph shares with licence notices, and pairs of them in a row, feed
a sparse multinomial logistic regression.  It learns the families from their names and customary
notices, and "no licence" from all paragraphs of the corpus that hold none.  A likely licence is given a family
if it holds most words of one of that family's templates.  Without such a template it counts,
as "unknown", only when its probability is above what nearly all paragraphs without a licence reach,
and what most notices of families reach that trial fits have not seen.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VarianceThresholdSelector
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorfold.llm.licence_families import FAMILIES, ORDINARY, notices
from factorfold.session import materialize

WORD = r"[a-z]+|[0-9]+(?:\.[0-9]+)*"
NONE, UNKNOWN = "none", "unknown"
FEATURES = 1 << 12
#: Words that keep a paragraph from being learned as one without a licence.
CUES = ("license", "licensed", "licence", "copyright", "rights", "reserved", "permission", "redistribution",
        "gnu", "mozilla")
CONFIRMED = 0.8
#: How many of the likeliest families are compared with their templates.
CANDIDATES = 3
#: Share of the paragraphs without a licence that lie at or below the threshold.
QUIET = 0.999
#: Share of the notices of unseen families that may lie below the threshold.
MISSED = 0.1
#: Each trial fit leaves out one family in this many.
LEFT_OUT = 3
#: Words in a row that a notice across lines may have and still be scored whole.
STRETCH = 40
SPELLINGS = ("licence", "licences", "licenced", "licensed", "licenses", "licensing")
LETTER = r"[\p{L}\p{N}]"
SENTENCE_END = r"[.!?][^\p{L}\p{N}]*$"
CONTINUED = r"^[^\p{L}\p{N}]*(?:\p{Ll}|[0-9]+\.[0-9])"


def words(text: str | Column) -> Column:
    """Lower-case words of a text, with the digits and dots of version numbers."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once however often lambdas in `use` read it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _words(text: str) -> list[str]:
    return re.findall(WORD, text.lower())


def _plain(word: str) -> str:
    return "license" if word in SPELLINGS else word


def templates() -> dict[str, list[list[str]]]:
    """Different words of each template by family, all forms of "license" written alike.

    An identifier counts without its version, and only beside the word "license".
    """
    def named(short: str) -> list[str]:
        return ["license", *[w for w in _words(short) if w.isalpha() and w not in ("only", "or", "later")]]

    found = {}
    for name, (ids, titles, texts) in FAMILIES.items():
        each = [named(i) for i in ids] + [_words(t) for t in (*titles, *texts)]
        found[name] = sorted({tuple(dict.fromkeys(map(_plain, t))) for t in each})
    return {name: [list(t) for t in each] for name, each in found.items()}


def _array(items: list) -> Column:
    return F.array(*[_array(i) if isinstance(i, list) else F.lit(i) for i in items])


def _grams(tokens: str) -> Column:
    """Words that occur in some notice, and each two of them that stand side by side."""
    vocabulary = sorted({w for _, notice in notices() for w in _words(notice)})
    # other words are null, and so are pairs with them
    known = F.transform(tokens, lambda word: F.when(word.isin(vocabulary), word))
    pair = lambda word, following: F.when(
        word.isNotNull() & following.isNotNull(), F.concat(word, F.lit(" "), following))
    return _bound(known, lambda known: F.array_compact(F.concat(
        known, F.zip_with(known, F.slice(known, 2, F.size(known)), pair))))


def _stretches(tokens: Column, step: int | Column) -> Column:
    """Overlapping stretches of 2 x `step` words; any `step` words in a row lie whole in one."""
    step = step if isinstance(step, Column) else F.lit(step)
    return _bound(tokens, lambda t: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(t) - step, F.lit(1)), step),
        lambda start: F.slice(t, start, 2 * step)))


def _blocks(docs: DataFrame) -> DataFrame:
    """Blocks of lines of `docs`, as :func:`paragraphs` cuts them: row, doc_id, block and its paragraphs."""
    def begins(before: Column, line: Column) -> Column:
        over = before.rlike(SENTENCE_END) & ~line.rlike(CONTINUED)
        return F.coalesce(~before.rlike(LETTER) | over, F.lit(True))

    starts = _bound(F.split("text", "\n"), lambda lines: F.struct(
        F.transform(lines, words).alias("said"),
        F.filter(F.transform(lines, lambda line, i: F.when(
            begins(F.get(lines, i - 1), line), i)), lambda i: i.isNotNull()).alias("starts")))
    blocks = _bound(starts, lambda x: F.transform(x["starts"], lambda start, i: F.struct(
        start.alias("block"), F.slice(x["said"], start + 1, F.coalesce(
            F.get(x["starts"], i + 1), F.size(x["said"])) - start).alias("lines"))))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                       F.explode(blocks).alias("b")).select("row", "doc_id", "b.*")
    piece = lambda place, wrapped, said: F.struct(
        place.alias("place"), F.lit(wrapped).alias("wrapped"), said.alias("words"))
    alone = F.transform("lines", lambda said, i: piece(F.col("block") + i, False, said))
    joined = F.when(F.size("lines") > 1, F.transform(
        _stretches(F.flatten("lines"), STRETCH), lambda said: piece(F.col("block"), True, said)))
    return rows.select("row", "doc_id", "block",
                       F.concat(alone, F.coalesce(joined, F.array())).alias("paragraphs"))


def paragraphs(docs: DataFrame) -> DataFrame:
    """Words of every line of `docs` (doc_id, text), and of lines that a sentence may run across.

    A block is a run of lines without a blank one, or one of comment marks only, that
    ends where a line ends a sentence.  Returns row (a number of the input row), doc_id,
    block (its first line), place, wrapped and words: one row for each line, and for a
    block of several lines also one for each stretch of its words, placed at its first line.
    """
    return (_blocks(docs).select("row", "doc_id", "block", F.explode_outer("paragraphs").alias("p"))
            .select("row", "doc_id", "block", "p.*").filter(F.size("words") > 0))


@dataclass(frozen=True)
class LicenceModel:
    """Classifier, its classes in order, and the least probability of an unknown licence."""

    classifier: PipelineModel
    classes: tuple[str, ...]
    threshold: float

    def score(self, lines: DataFrame) -> DataFrame:
        """`lines` (words and others) with the likeliest families and the probability of any licence."""
        found = self.classifier.transform(lines.withColumn("_grams", _grams("words")))
        chance = vector_to_array("probability")
        families = F.zip_with(F.slice(chance, 2, len(self.classes) - 1), _array(list(self.classes[1:])),
                              lambda p, name: F.struct(p.alias("p"), name.alias("name")))
        return found.select(*lines.columns, (1 - F.get(chance, F.lit(0))).alias("licence"),
                            F.slice(F.sort_array(families, asc=False), 1, CANDIDATES)["name"].alias("likely"))


def _hashed() -> HashingTF:
    return HashingTF(inputCol="_grams", outputCol="features", numFeatures=FEATURES, binary=True)


def _background(docs: DataFrame) -> DataFrame:
    """What the classifier sees of all paragraphs of `docs` without a licence: features, n and half.

    These are the paragraphs of blocks without a word of licensing and unlike any template.
    Those with the same features are one row, and n is their number.  half, 0 or 1, parts the rows in two.
    """
    cued = F.exists("paragraphs", lambda p: F.arrays_overlap(p["words"], _array(list(CUES)))
                    | _resembles(p["words"]))
    grams = F.sort_array(F.array_distinct(_grams("words")))
    sets = (_blocks(docs).filter(~cued).select(F.explode_outer("paragraphs.words").alias("words"))
            .filter(F.size("words") > 0).groupBy(grams.alias("_grams")).agg(F.count("*").alias("n")))
    half = F.pmod(F.xxhash64("_grams"), F.lit(2)).alias("half")
    return materialize(_hashed().transform(sets).select("features", "n", half))


def _fit(families: list[str], background: DataFrame) -> PipelineModel:
    """Classifier of no licence, learned from `background`, and of `families`, from their notices.

    Features that none of them has are left out; its table of weights is then small and without gaps.
    """
    classes = (NONE, *families)
    told = [(float(classes.index(k)), _words(t), 4.0) for k, t in notices() if k in families]
    # no word makes a notice on its own
    alone = sorted({w for _, words, _ in told for w in words})
    told += [(0.0, words, 1.0) for words in [*map(_words, ORDINARY), *([w] for w in alone)]]
    # paragraphs weigh as much as the notices, however many there are
    each = len(told) / (background.agg(F.sum("n")).first()[0] or 1)
    rows = background.sparkSession.createDataFrame(told, "label double, words array<string>, weight double")
    learned = _hashed().transform(rows.withColumn("_grams", _grams("words"))).select(
        "label", "features", "weight").union(
        background.select(F.lit(0.0), "features", F.col("n") * F.lit(each)))
    return Pipeline(stages=[
        VarianceThresholdSelector(featuresCol="features", outputCol="present"),
        LogisticRegression(featuresCol="present", family="multinomial", regParam=1e-3, maxIter=30,
                           weightCol="weight")]).fit(learned)


def _reached(scored: DataFrame, share: float) -> float:
    """Least licence probability that a `share` of the paragraphs in `scored` (licence, n) do not exceed.

    Paragraphs are counted by steps of a ten-thousandth.
    """
    steps = (scored.groupBy(F.floor(F.col("licence") * 10_000).alias("step"))
             .agg(F.sum("n").alias("n"), F.max("licence").alias("most")).orderBy("step").collect())
    wanted, below = share * sum(step.n for step in steps), 0
    for step in steps:
        below += step.n
        if below >= wanted:
            return step.most
    return 0.0


def train(docs: DataFrame) -> LicenceModel:
    """Fit the classifier to the notices of all families and to all paragraphs of `docs` without a licence.

    Two trial fits set the threshold for licences of no known family.  Each learns from one half of
    those paragraphs and without some of the families.  The threshold is at least one half, at least what
    nearly all paragraphs stay below in the trial that has not seen them, and at least what one in
    ten notices of left-out families stays below.
    """
    background = _background(docs)
    licence = (1 - F.get(vector_to_array("probability"), F.lit(0))).alias("licence")
    quiet, unseen = [], []
    for half in range(2):
        left_out = list(FAMILIES)[half::LEFT_OUT]
        trial = _fit([k for k in FAMILIES if k not in left_out], background.filter(F.col("half") == half))
        asked = docs.sparkSession.createDataFrame(
            [(_words(t), 1) for k, t in notices() if k in left_out], "words array<string>, n long")
        unseen.append(trial.transform(_hashed().transform(asked.withColumn("_grams", _grams("words"))))
                      .select(licence, "n"))
        quiet.append(trial.transform(background.filter(F.col("half") != half)).select(licence, "n"))
    threshold = max(0.5, _reached(quiet[0].union(quiet[1]), QUIET), _reached(unseen[0].union(unseen[1]), MISSED))
    return LicenceModel(PipelineModel([_hashed(), _fit(list(FAMILIES), background)]),
                        (NONE, *FAMILIES), threshold)


def licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """Licence notices in `docs` (doc_id, text): doc_id, place of the line, family, licence.

    family is "unknown" where no template confirms the prediction; licence is the
    probability that the words are a licence at all.  A notice that runs across lines has
    one row, at the first line of its block.  Null and empty texts have no rows.
    """
    known = F.create_map(*[x for k, each in templates().items() for x in (F.lit(k), _array(each))])
    checked = F.transform("likely", lambda name: F.struct(name.alias("family"), F.array_max(
        F.transform(F.filter(known[name], _confirms), lambda t: F.size(t))).alias("held")))
    named, wrapped = F.col("held") > 0, F.col("wrapped")
    found = (model.score(paragraphs(docs)).filter(F.col("licence") > 0.5)
             .withColumn("best", F.get(F.filter(checked, lambda c: c["held"].isNotNull()), F.lit(0)))
             .withColumn("family", F.coalesce("best.family", F.lit(UNKNOWN)))
             .withColumn("held", F.coalesce("best.held", F.lit(0)))
             .filter(named | (F.col("licence") > model.threshold)))
    # lines hold a notice together if they confirm a longer template than any of them does; it then
    # stands for theirs and for unnamed lines around it
    block, family = (Window.partitionBy("row", "block", *more) for more in ((), ("family",)))
    same = Window.partitionBy("row", "block", "family", "wrapped").orderBy(F.desc("licence"))
    longest = lambda rows: F.coalesce(F.max(F.when(rows, F.col("held"))).over(family), F.lit(0))
    told = (found.withColumn("across", longest(wrapped) > longest(~wrapped))
            .withColumn("any_across", F.max("across").over(block))
            .withColumn("alone", ~F.max(named | ~wrapped).over(block))
            .withColumn("nth", F.row_number().over(same)))
    return told.filter(F.when(wrapped, (F.col("nth") == 1) & (F.col("across") | F.col("alone")))
                       .when(named, ~F.col("across")).otherwise(~F.col("any_across"))).select(
        "doc_id", "place", "family", "licence")


def _confirms(template: Column) -> Column:
    """Whether most of a template's different words stand close together in a line."""
    alike = F.transform("words", lambda w: F.when(w.isin(*SPELLINGS), "license").otherwise(w))
    return F.exists(_stretches(alike, 2 * F.size(template)), lambda part: F.size(
        F.array_intersect(template, part)) >= CONFIRMED * F.size(template))


def _resembles(said: Column) -> Column:
    """Whether a line without any of CUES holds most of a template, or is itself mostly a piece of one."""
    # all but this many of a template's words can be missing from a line that is like it
    least = lambda template: math.ceil(min(len(template), 5) * CONFIRMED)
    every = [t for each in templates().values() for t in each
             if len(t) - len(set(t) & set(CUES)) >= least(t)]
    # a line with most of a template has one of its longest words, as there are more of them than may be missing
    telling = sorted({w for t in every for w in sorted(t, key=len)[math.ceil(len(t) * CONFIRMED) - 1:]})
    known = sorted({w for t in every for w in t})

    def alike(template: Column, said: Column, held: Column) -> Column:
        common, whole = F.size(F.array_intersect(template, held)), F.size(template)
        return ((common >= CONFIRMED * F.least(whole, F.size(said)))
                & (common >= F.least(whole, F.lit(5)) * CONFIRMED))

    return _bound(F.array_distinct(said), lambda said: _bound(F.filter(said, lambda w: w.isin(known)), lambda held: (
        F.exists(held, lambda w: w.isin(telling)) | (F.size(held) >= CONFIRMED * F.size(said)))
        & F.exists(_array(every), lambda t: alike(t, said, held))))
