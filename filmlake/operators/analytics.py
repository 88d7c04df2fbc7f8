"""Reports over the stored catalog: profit, per-company and per-genre counts and finances.

Repeated links and repeated movies count each time, as plain joins of the
stored rows do. Filters and column pruning reach both scans, the planner picks
the join by the measured sizes, and sums combine map-side before their shuffle,
which collapses a hot key such as a company linked to a sixth of all movies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmlake.operators.scans import value_positions

DEFAULT_MIN_BUDGET = 10000
DEFAULT_FIRST_YEAR = 1970
DEFAULT_COMPANY = 6194


def movie_profit(movies: DataFrame, min_budget: int = DEFAULT_MIN_BUDGET) -> DataFrame:
    """Profit per stored movie row with budget strictly above ``min_budget``."""
    return movies.where(F.col("budget") > min_budget).select(
        "title", "budget", "revenue", (F.col("revenue") - F.col("budget")).alias("profit")
    )


def entity_movie_counts(entities: DataFrame, links: DataFrame, target: str, out_id: str) -> DataFrame:
    """Pairs of a dimension row and a link row with equal id, counted per (id, name)."""
    per_entity = links.groupBy(target).agg(F.count(F.lit(1)).alias("_links"))
    per_name = entities.groupBy("id", "name").agg(F.count(F.lit(1)).alias("_copies"))
    joined = per_name.join(per_entity, per_name["id"] == per_entity[target], "inner")
    return joined.select(
        F.col("id").alias(out_id), "name", (F.col("_copies") * F.col("_links")).alias("movienum")
    )


def company_movie_counts(companies: DataFrame, movie_company: DataFrame) -> DataFrame:
    return entity_movie_counts(companies, movie_company, "company_id", "company_id")


def genre_movie_counts(genres: DataFrame, movie_genre: DataFrame) -> DataFrame:
    return entity_movie_counts(genres, movie_genre, "genre_id", "genre_id")


def yearly_finance(
    movies: DataFrame,
    links: DataFrame,
    target: str,
    target_id: int,
    min_budget: int = DEFAULT_MIN_BUDGET,
    first_year: int = DEFAULT_FIRST_YEAR,
) -> DataFrame:
    """Per release year: budget and revenue sums and pair count for one linked entity."""
    chosen = links.where(F.col(target) == F.lit(target_id)).select("movie_id")
    qualifying = movies.where((F.col("budget") > min_budget) & (F.col("release_year") >= first_year))
    return qualifying.join(chosen, "movie_id").groupBy("release_year").agg(
        F.sum("budget").alias("bud"), F.sum("revenue").alias("rev"), F.count(F.lit(1)).alias("num")
    )


def company_yearly_finance(movies, movie_company, company_id=DEFAULT_COMPANY, min_budget=DEFAULT_MIN_BUDGET, first_year=DEFAULT_FIRST_YEAR):
    return yearly_finance(movies, movie_company, "company_id", company_id, min_budget, first_year)


def genre_yearly_finance(movies, movie_genre, genre_id, min_budget=DEFAULT_MIN_BUDGET, first_year=DEFAULT_FIRST_YEAR):
    return yearly_finance(movies, movie_genre, "genre_id", genre_id, min_budget, first_year)


def profit_series(profit: DataFrame) -> DataFrame:
    """Scatter data: x budget, y profit, label title."""
    return profit.select(F.col("budget").alias("x"), F.col("profit").alias("y"), F.col("title").alias("label"))


def thin_points(points: DataFrame, cells: int = 200) -> DataFrame:
    """Scatter points ``x``, ``y`` and ``label`` thinned to about ``cells`` by ``cells``, each with the ``movies`` it stands for.

    The ranges of both axes are cut into equal cells and one point of each cell
    stays. Points with the smallest or largest value of an axis form cells of their
    own, so the extremes are always among those that stay.
    """
    edges = points.agg(*[f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in ("x", "y")])
    whole = lambda c: F.col(c).cast("decimal(38,0)")
    cell = lambda c: F.least(F.floor(F.try_divide((whole(c) - whole(f"min_{c}")) * cells, whole(f"max_{c}") - whole(f"min_{c}"))), F.lit(cells - 1))
    at = [cell("x"), cell("y"), *[F.col(c) == F.col(f"{end}_{c}") for end in ("min", "max") for c in ("x", "y")]]
    # The edges are a single row.
    placed = points.crossJoin(F.broadcast(edges)).select("x", "y", "label", F.struct(*at).alias("_cell"))
    kept = placed.groupBy("_cell").agg(F.min(F.struct("x", "y", "label")).alias("_point"), F.count(F.lit(1)).alias("movies"))
    return kept.select("_point.*", "movies")


def company_series(counts: DataFrame) -> DataFrame:
    """Scatter data: the movie count on both axes, labelled by company name."""
    return counts.select(F.col("movienum").alias("x"), F.col("movienum").alias("y"), F.col("name").alias("label"))


def yearly_finance_series(finance: DataFrame) -> DataFrame:
    """Grouped-bar data: a Budget bar carrying the count and a Revenue bar per year."""
    bars = finance.select(
        "release_year",
        F.explode(
            F.array(
                F.struct(F.lit("Budget").alias("series"), F.col("bud").alias("y"), F.col("num").alias("label")),
                F.struct(F.lit("Revenue").alias("series"), F.col("rev").alias("y"), F.lit(None).cast("bigint").alias("label")),
            )
        ).alias("_bar"),
    )
    return bars.select(
        F.col("_bar.series").alias("series"),
        F.col("release_year").alias("x"),
        F.col("_bar.y").alias("y"),
        F.col("_bar.label").alias("label"),
    )


def linked_totals(movies: DataFrame, links: DataFrame, target: str, min_budget: int = DEFAULT_MIN_BUDGET) -> DataFrame:
    """Per linked entity: budget, revenue and profit sums and pair count over movies above the threshold."""
    totals = movies.where(F.col("budget") > min_budget).join(links.select("movie_id", target), "movie_id").groupBy(target).agg(
        F.sum("budget").alias("bud"), F.sum("revenue").alias("rev"), F.count(F.lit(1)).alias("num")
    )
    return totals.select(target, "bud", "rev", (F.col("rev") - F.col("bud")).alias("profit"), "num")


def company_profit_totals(movies, movie_company, min_budget=DEFAULT_MIN_BUDGET):
    return linked_totals(movies, movie_company, "company_id", min_budget).select(
        "company_id", "bud", "rev", "profit", "num"
    )


def return_on_budget_by_genre(movies, movie_genre, min_budget=DEFAULT_MIN_BUDGET):
    totals = linked_totals(movies, movie_genre, "genre_id", min_budget)
    return totals.select(
        "genre_id",
        F.col("num").alias("pairs"),
        "bud",
        "rev",
        (F.col("rev").cast("double") / F.col("bud").cast("double")).alias("ratio"),
    )


def revenue_share_by_year(movies: DataFrame, links: DataFrame, target: str, min_budget: int = DEFAULT_MIN_BUDGET) -> DataFrame:
    """Per linked entity and release year: revenue of its movie rows above the threshold and its share of the year's total.

    The share is null in a year without revenue. Co-productions count in full for every company, so shares of one year may add up to more than one.
    The year totals are one row per year, a small table the planner can broadcast by its measured size.
    """
    qualifying = movies.where((F.col("budget") > min_budget) & F.col("release_year").isNotNull())
    linked = qualifying.join(links.select("movie_id", target), "movie_id")
    per = linked.groupBy(target, "release_year").agg(F.sum("revenue").alias("rev"))
    totals = qualifying.groupBy("release_year").agg(F.sum("revenue").alias("_total"))
    return per.join(totals, "release_year").select(
        target, "release_year", "rev", F.try_divide("rev", "_total").alias("share")
    )


def top_profit_movies(movies: DataFrame, k: int = 10, min_budget: int = DEFAULT_MIN_BUDGET) -> DataFrame:
    """The k rows with the largest profit (ties by movie id, then title); a top-k, not a full sort."""
    profit = movies.where(F.col("budget") > min_budget).select(
        "movie_id", "title", "budget", "revenue", (F.col("revenue") - F.col("budget")).alias("profit")
    )
    order = [F.col("profit").desc(), F.col("movie_id").asc(), F.col("title").asc()]
    top = profit.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "movie_id", "title", "budget", "revenue", "profit")


def profit_rank_within_year(movies: DataFrame, min_budget: int = DEFAULT_MIN_BUDGET) -> DataFrame:
    """Rank by profit within each release year (ties share a rank), computed without a per-year window."""
    rows = movies.where((F.col("budget") > min_budget) & F.col("release_year").isNotNull()).select(
        "movie_id", "release_year", (F.col("revenue") - F.col("budget")).alias("profit")
    )
    ranks = value_positions(rows, ["release_year"], "profit", descending=True).select(
        F.col("release_year").alias("_year"), F.col("profit").alias("_profit"), "_before", "_group_rows"
    )
    same = (F.col("release_year") == F.col("_year")) & F.col("profit").eqNullSafe(F.col("_profit"))
    return rows.join(ranks, same).select(
        "movie_id", "release_year", "profit",
        (F.col("_before") + 1).cast("int").alias("year_rank"), F.col("_group_rows").alias("movies_in_year"),
    )


def yearly_release_rollup(movies: DataFrame) -> DataFrame:
    """Count, budget and revenue by (year, month), with yearly subtotals and a grand total."""
    rolled = movies.rollup("release_year", "release_month").agg(
        F.count(F.lit(1)).alias("movies"),
        F.sum("budget").alias("bud"),
        F.sum("revenue").alias("rev"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "month").when(F.col("_gid") == 1, "year").otherwise("all")
    return rolled.select(level.alias("level"), "release_year", "release_month", "movies", "bud", "rev")


def genre_year_cube(movies: DataFrame, movie_genre: DataFrame) -> DataFrame:
    """Pair counts and revenue for every (genre, year) combination and all subtotals."""
    # Summed per (genre, year) first: the cube then expands one row for each pair, not for each link.
    pairs = (
        movies.join(movie_genre.select("movie_id", "genre_id"), "movie_id")
        .groupBy("genre_id", "release_year")
        .agg(F.count(F.lit(1)).alias("_pairs"), F.sum("revenue").alias("_revs"))
    )
    cubed = pairs.cube("genre_id", "release_year").agg(
        F.sum("_pairs").alias("pairs"), F.sum("_revs").alias("rev"), F.grouping_id().alias("_gid")
    )
    level = (
        F.when(F.col("_gid") == 0, "both")
        .when(F.col("_gid") == 1, "genre")
        .when(F.col("_gid") == 2, "year")
        .otherwise("all")
    )
    return cubed.select(level.alias("level"), "genre_id", "release_year", "pairs", "rev")


def company_active_years(movies: DataFrame, movie_company: DataFrame) -> DataFrame:
    """First and last release year and distinct movie count of each company with a stored linked movie."""
    years = movies.groupBy("movie_id").agg(F.min("release_year").alias("_first"), F.max("release_year").alias("_last"))
    pairs = movie_company.select("movie_id", "company_id").distinct()
    joined = pairs.join(years, "movie_id", "inner")
    return joined.groupBy("company_id").agg(
        F.min("_first").alias("first_year"),
        F.max("_last").alias("last_year"),
        F.count(F.lit(1)).alias("movies"),
    )


def company_coproduction_pairs(movie_company: DataFrame) -> DataFrame:
    """Unordered company pairs sharing movies, with the number of distinct shared movies."""
    links = movie_company.select("movie_id", "company_id").distinct()
    a = links.select("movie_id", F.col("company_id").alias("company_a"))
    b = links.select("movie_id", F.col("company_id").alias("company_b"))
    pairs = a.join(b, "movie_id", "inner").where(F.col("company_a") < F.col("company_b"))
    return pairs.groupBy("company_a", "company_b").agg(F.count(F.lit(1)).alias("shared"))


def company_genre_mix(movie_company: DataFrame, movie_genre: DataFrame) -> DataFrame:
    """Distinct movies per (company, genre) and their share of the company's movies that have a genre."""
    mc = movie_company.select("movie_id", "company_id").distinct()
    mg = movie_genre.select("movie_id", "genre_id").distinct()
    pairs = mc.join(mg, "movie_id", "inner")
    per_pair = pairs.groupBy("company_id", "genre_id").agg(F.count(F.lit(1)).alias("movies"))
    with_genre = mc.join(mg.select("movie_id").distinct(), "movie_id", "left_semi")
    per_company = with_genre.groupBy("company_id").agg(F.count(F.lit(1)).alias("_company_movies"))
    joined = per_pair.join(per_company, "company_id", "inner")
    return joined.select(
        "company_id", "genre_id", "movies", (F.col("movies") / F.col("_company_movies")).alias("share")
    )


def budget_percentiles_by_decade(movies: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9)) -> DataFrame:
    """Exact budget percentiles per release decade, linearly interpolated between neighbouring values.

    Values are counted first, then placed with a distributed sort, so a decade
    holding most rows is still spread over many tasks.
    """
    rows = movies.where(F.col("release_year").isNotNull()).select(
        (F.floor(F.col("release_year") / 10) * 10).cast("int").alias("decade"), "budget"
    )
    placed = value_positions(rows, ["decade"], "budget")
    at = lambda place: F.max(F.when((F.col("_before") <= place) & (place < F.col("_before") + F.col("_rows")), F.col("budget")))
    found, values = [], []
    for q in quantiles:
        name, exact = f"p{int(round(q * 100))}", F.lit(q) * (F.col("_group_rows") - 1)
        found += [at(F.floor(exact)).alias(f"_low_{name}"), at(F.ceil(exact)).alias(f"_high_{name}")]
        low, high = F.col(f"_low_{name}"), F.col(f"_high_{name}")
        values.append((low + (high - low) * (exact - F.floor(exact))).cast("double").alias(name))
    return placed.groupBy("decade", "_group_rows").agg(*found).select("decade", F.col("_group_rows").alias("movies"), *values)


def sample_movies(movies: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each stored row kept independently with probability ``fraction``, however its files are split.

    The draw hashes the seed with a row's file and its position there, so the
    same seed on the same files gives the same rows.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return movies.where(F.shiftrightunsigned(place, 11) < F.lit(int(fraction * (1 << 53))))
