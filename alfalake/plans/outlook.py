"""Who reaches the 80% goal by 2030: chances by state, and a prediction by municipality.

* ``goal_probability``: carries each state's pace forward, and says how firm
  that projection is by drawing its municipalities again and again;
* ``predict_goal``: a logistic regression on a municipality's indicators.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alfalake.functions.expressions import GOAL_RATE, state_code
from alfalake.plans import gold, silver
from alfalake.plans.analysis import YEARS_TO_2030
from alfalake.session import job_folder

#: With 10,000 draws the chance's standard error is at most 0.005.
DRAWS = 10_000
#: Municipalities of a state that one task draws from, about.
BLOCK_ROWS = 5_000


def _projected(m2023, m2024):
    return m2024 + YEARS_TO_2030 * (m2024 - m2023)


def goal_probability(evolution: DataFrame, goal: float = GOAL_RATE, draws: int = DRAWS,
                     block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per state code: municipalities, projected 2030 rate, and the chance that a redrawn state reaches the goal.

    A redrawn state has as many municipalities as the state, drawn with
    replacement.  A large state is split into blocks: how many of the draws
    fall into each block follows from the block sizes and a seed that all its
    blocks share, so each block draws its own part and the sums add up.
    """
    rows = evolution.where("taxa_2023 IS NOT NULL AND taxa_2024 IS NOT NULL").select(
        state_code("id_municipio").alias("codigo_uf"), "id_municipio", "taxa_2023", "taxa_2024")
    states = rows.groupBy("codigo_uf").agg(F.count(F.lit(1)).alias("municipios"), F.avg("taxa_2023").alias("_a"),
                                           F.avg("taxa_2024").alias("_b"))
    n_blocks = F.ceil(F.col("municipios") / block_rows)
    placed = rows.join(states.select("codigo_uf", n_blocks.alias("_blocks")), "codigo_uf").withColumn(
        "block", F.pmod(F.xxhash64("id_municipio"), F.col("_blocks")))
    sizes = placed.groupBy("codigo_uf", "block").agg(F.count(F.lit(1)).alias("n")).groupBy("codigo_uf").agg(
        F.array_sort(F.collect_list(F.struct("block", "n"))).alias("sizes"))  # one entry per BLOCK_ROWS rows

    def draw(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("id_municipio")
        code, number, parts = block["codigo_uf"].iloc[0], block["block"].iloc[0], block["sizes"].iloc[0]
        n = np.array([p["n"] for p in parts], float)
        state_seed = int.from_bytes(code.encode(), "little")
        share = np.random.default_rng(state_seed).multinomial(int(n.sum()), n / n.sum(), draws)
        mine = share[:, [p["block"] for p in parts].index(number)]
        rng = np.random.default_rng([state_seed, int(number) + 1])
        rates = block[["taxa_2023", "taxa_2024"]].to_numpy()
        sums = np.array([rates[rng.integers(0, len(rates), k)].sum(0) for k in mine])
        return pd.DataFrame({"codigo_uf": code, "draw": np.arange(draws), "s2023": sums[:, 0], "s2024": sums[:, 1]})

    sums = placed.join(sizes, "codigo_uf").groupBy("codigo_uf", "block").applyInPandas(
        draw, "codigo_uf string, draw long, s2023 double, s2024 double")
    drawn = sums.groupBy("codigo_uf", "draw").agg(F.sum("s2023").alias("a"), F.sum("s2024").alias("b")).join(
        states.select("codigo_uf", "municipios"), "codigo_uf")
    # Sums of decimals carry binary noise, which mustn't decide whether a rate of exactly the goal counts.
    reached = _projected(F.col("a"), F.col("b")) / F.col("municipios") >= goal - 1e-9
    chances = drawn.groupBy("codigo_uf").agg(F.avg(reached.cast("double")).alias("probabilidade"))
    return states.join(chances, "codigo_uf").select(
        "codigo_uf", "municipios", _projected(F.col("_a"), F.col("_b")).alias("taxa_projetada_2030"), "probabilidade")


def q_goal_probability(spark: SparkSession, input_dir: str) -> DataFrame:
    return goal_probability(gold.evolution(silver.municipality_consolidated(spark, input_dir), "id_municipio"))


MEASURES = ("taxa_alfabetizacao", "media_portugues", "meta_proxima", "distancia_meta")


def goal_features(scorecard: DataFrame, year: int) -> DataFrame:
    """A municipality's measures of one year: rate, score, next year's target and the distance to it."""
    target = F.col(f"meta_{year + 1}")
    return scorecard.where((F.col("ano") == year) & F.col("taxa_alfabetizacao").isNotNull()).select(
        "id_municipio", "taxa_alfabetizacao", "media_portugues", target.alias("meta_proxima"),
        (target - F.col("taxa_alfabetizacao")).alias("distancia_meta"))


def goal_labels(scorecard: DataFrame, year: int) -> DataFrame:
    """1 where a municipality's rate reached that year's target, else 0."""
    return scorecard.where((F.col("ano") == year) & F.col("taxa_alfabetizacao").isNotNull()
                           & F.col("meta_ano_vigente").isNotNull()).select(
        "id_municipio", (F.col("taxa_alfabetizacao") >= F.col("meta_ano_vigente")).cast("double").alias("label"))


def fit_logistic(rows: DataFrame, features: list[str], label: str, penalty: float = 0.01) -> Column:
    """The probability that ``label`` is 1 as an expression of ``features``, fitted to ``rows``.

    Newton's method: each step is one aggregate over the rows, which gives the sums that the next coefficients need.
    ``penalty`` holds the coefficients of standardized features back, so that a feature that never varies has none.
    """
    stats = rows.agg(*[f(x).alias(f"{name}_{x}") for x in features for name, f in (("mean", F.avg), ("std", F.stddev_pop))]).first()
    xs = [F.lit(1.0)] + [(F.col(x) - stats[f"mean_{x}"]) / (stats[f"std_{x}"] or 1.0) for x in features]
    held = np.diag([0.0] + [penalty] * len(features))
    w, pairs = np.zeros(len(xs)), [(i, j) for i in range(len(xs)) for j in range(i + 1)]

    def probability() -> Column:
        return 1 / (1 + F.exp(-sum((x * float(c) for x, c in zip(xs, w)), F.lit(0.0))))

    for _ in range(25):
        at = rows.select(F.col(label).alias("y"), probability().alias("p"), *[x.alias(f"x{i}") for i, x in enumerate(xs)])
        sums = at.agg(*[F.avg((F.col("p") - F.col("y")) * F.col(f"x{i}")) for i in range(len(xs))],
                      *[F.avg(F.col("p") * (1 - F.col("p")) * F.col(f"x{i}") * F.col(f"x{j}")) for i, j in pairs]).first()
        slope, bend = np.array(sums[:len(xs)]) + held @ w, held.copy()
        for (i, j), v in zip(pairs, sums[len(xs):]):
            bend[i, j] += v
            bend[j, i] = bend[i, j]
        step = np.linalg.solve(bend, slope)
        w = w - step
        if np.abs(step).max() < 1e-8:
            break
    return probability()


def predict_goal(scorecard: DataFrame, year: int = 2024) -> DataFrame:
    """Per municipality with a rate in ``year``: the chance of keeping up with its targets, and the verdict.

    No one knows the 2030 rates yet.  The targets lead to 80% in 2030, so
    reaching the next year's target stands for reaching the goal: the model
    learns from last year's measures who reached this year's target, and is
    applied to this year's measures.  A missing measure takes the mean of the
    training rows and is flagged.  Without labels of both kinds the observed
    share is the prediction.
    """
    known = goal_features(scorecard, year - 1).join(goal_labels(scorecard, year), "id_municipio")
    stats = known.agg(F.avg("label").alias("label"), *[F.avg(m).alias(m) for m in MEASURES]).first()
    rows = goal_features(scorecard, year)
    if stats["label"] in (None, 0.0, 1.0):
        scored = rows.select("id_municipio", F.lit(stats["label"]).cast("double").alias("probabilidade"))
    else:
        def filled(df: DataFrame) -> DataFrame:
            return df.withColumns({f"sem_{m}": F.col(m).isNull().cast("double") for m in MEASURES}
                                  | {m: F.coalesce(m, F.lit(stats[m] or 0.0)) for m in MEASURES})

        path = f"{job_folder(known.sparkSession, 'goal-model')}/rows"
        filled(known).write.parquet(path)
        chance = fit_logistic(known.sparkSession.read.parquet(path), [*MEASURES, *[f"sem_{m}" for m in MEASURES]], "label")
        scored = filled(rows).select("id_municipio", chance.alias("probabilidade"))
    return scored.withColumn("atinge_meta_2030", F.col("probabilidade") >= 0.5)


def q_predict_goal(spark: SparkSession, input_dir: str) -> DataFrame:
    return predict_goal(gold.gold_municipality_scorecard(spark, input_dir))
