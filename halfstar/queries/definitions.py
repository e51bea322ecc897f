"""Pieces of DuckDB SQL from which the `<NAME>_SQL` definitions are put together.

They say what a result is in the most direct way, with no regard for cost. No job runs them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

TERM_KEYS = {"movie": "movie_id", "user": "user_id"}
RAW = {"movie": "0", "user": "0", "day": "0"}
BASELINE = {"movie": "5", "user": "5"}
RATING_COLUMNS = "user_id, movie_id, rating, ts_epoch"
COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in RATING_COLUMNS.split(", "))
INSTANT = "make_timestamp(ts_epoch * 1000000)"
GRID = "grid AS (SELECT range * 0.25::DOUBLE AS lam FROM range(41))"


def statement(*parts: str) -> str:
    """A query from its common table expressions, followed by its final SELECT."""
    *tables, select = parts
    return "WITH " + ",\n".join(tables) + "\n" + select


def nearest(unit: str, instant: str = INSTANT) -> str:
    """The date of the nearest start of a day, Sunday week, month or year."""
    start = f"date_trunc('{unit}', {instant})"
    if unit == "week":
        start = f"(date_trunc('week', {instant} + INTERVAL 1 DAY) - INTERVAL 1 DAY)"
    end = f"({start} + INTERVAL 1 {unit})"
    is_early = f"2 * epoch_us({instant}) < epoch_us({start}) + epoch_us({end})"
    return f"CAST(if({is_early}, {start}, {end}) AS DATE)"


PERIODS = ", ".join(
    f"{nearest(unit)} AS {unit}" for unit in ("day", "week", "month", "year")
)


def usable(name: str, table: str) -> str:
    """`name`: the complete ratings of a table, with their periods."""
    return (
        f"{name} AS (SELECT {RATING_COLUMNS}, {PERIODS} FROM {table} WHERE {COMPLETE})"
    )


TRAIN = usable("train", "ratings")
PROBE = usable("probe", "probe_ratings")
AUDIT = usable("audit", "audit_ratings")


def known(*keys: str, train: str = "train") -> str:
    """Whether each key occurs in the training rows."""
    return (
        "("
        + " AND ".join(f"{key} IN (SELECT {key} FROM {train})" for key in keys)
        + ")"
    )


TEST = f"test AS (FROM probe WHERE {known('user_id', 'movie_id')})"


def snapped(value: str) -> str:
    return f"if(abs({value}) <= 1e-9, 0, {value})"


def joined(
    rows: str, terms: Sequence[str], model: str = "fit", by: Sequence[str] = ()
) -> str:
    """A FROM clause: the rows with `mu` and `b_<term>` of a `fitted` model."""
    clause = f"{rows} JOIN {model}_mean " + (
        f"USING ({', '.join(by)})" if by else "ON true"
    )
    for term in terms:
        clause += f" LEFT JOIN {model}_{term} USING ({', '.join([*by, TERM_KEYS.get(term, term)])})"
    return clause


def predicted(terms: Sequence[str]) -> str:
    return "(" + " + ".join(["mu", *(f"b_{term}" for term in terms)]) + ")"


def rmse(terms: Sequence[str]) -> str:
    return f"sqrt(avg((rating - {predicted(terms)}) ** 2))"


def effect(
    term: str,
    earlier: Sequence[str],
    penalty: str = "0",
    model: str = "fit",
    rows: str = "train",
    by: Sequence[str] = (),
) -> str:
    """`<model>_<term>`: each key's `n_<term>` and `b_<term>`."""
    return f"""{model}_{term} AS (
        SELECT {", ".join([*by, TERM_KEYS.get(term, term)])}, count(*) AS n_{term},
               fsum(rating - {predicted(earlier)}) / (count(*) + {penalty}) AS b_{term}
        FROM {joined(rows, earlier, model, by)}
        GROUP BY {", ".join([*by, TERM_KEYS.get(term, term)])})"""


def fitted(
    penalties: Mapping[str, str],
    model: str = "fit",
    rows: str = "train",
    by: Sequence[str] = (),
) -> str:
    """`<model>_mean` and one `effect` per term, fitted separately for each value of `by`."""
    columns = ", ".join([*by, "avg(rating) AS mu", "count(*) AS n_train"])
    mean = f"{model}_mean AS (SELECT {columns} FROM {rows} GROUP BY ALL)"
    terms = list(penalties)
    effects = (
        effect(t, terms[:i], penalties[t], model, rows, by) for i, t in enumerate(terms)
    )
    return ",\n".join([mean, *effects])


def with_best(curve: str, penalties: str = "lam", error: str = "rmse") -> str:
    """A SELECT of a curve with `is_best`."""
    return f"""SELECT *, ({penalties}) IS NOT DISTINCT FROM (
            SELECT min(({penalties})) FROM {curve}
            WHERE {error} <= (SELECT min({error}) FROM {curve}) + 1e-12) AS is_best
        FROM {curve}"""


def _curve(terms: Sequence[str]) -> str:
    return f"""errors_{terms[-1]} AS (
        SELECT lam, {rmse(terms)} AS rmse, count({predicted(terms)}) AS n_scored
        FROM grid LEFT JOIN (FROM {joined("(FROM test, grid)", terms, "swept", ["lam"])})
            USING (lam)
        GROUP BY lam),
    curve_{terms[-1]} AS ({with_best(f"errors_{terms[-1]}")})"""


# `curve_movie`, `curve_user` and `curve_day`, from `train` and `test`.
CURVES = ",\n".join(
    [
        GRID,
        fitted(dict.fromkeys(RAW, "lam"), "swept", "(FROM train, grid)", ["lam"]),
        *(_curve(list(RAW)[:depth]) for depth in (1, 2, 3)),
    ]
)
TUNED = {term: f"(SELECT lam FROM curve_{term} WHERE is_best)" for term in RAW}
FINAL_MODEL = ",\n".join([TRAIN, PROBE, TEST, CURVES, fitted(TUNED, "final")])

# `cells`: each user's mean residual per movie under the baseline model `fit`.
CELLS = f"""{TRAIN}, {fitted(BASELINE)},
    cells AS (
        SELECT user_id, movie_id, avg(rating - {predicted(BASELINE)}) AS cell
        FROM {joined("train", BASELINE)} GROUP BY ALL)"""

# `parsed` and `entries`: one row per line of the archive.
PARSED_RATINGS = r"""fields AS (
        SELECT file_id, line, [trim(field, ' ') FOR field IN split(line, '::')] AS f
        FROM rating_lines),
    checked AS (
        SELECT *, coalesce(len(f) = 4
            AND regexp_full_match(f[1], '[0-9]{1,18}') AND regexp_full_match(f[2], '[0-9]{1,18}')
            AND regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?')
            AND TRY_CAST(f[3] AS DOUBLE) BETWEEN 0.5 AND 5
            AND regexp_full_match(f[4], '-?[0-9]{1,10}'), false) AS valid
        FROM fields),
    parsed AS (
        SELECT file_id, if(valid, f[1], NULL)::BIGINT AS user_id,
               if(valid, f[2], NULL)::BIGINT AS movie_id, if(valid, f[3], NULL)::DOUBLE AS rating,
               if(valid, f[4], NULL)::BIGINT AS ts_epoch, if(valid, NULL, line) AS bad_line
        FROM checked)"""

PARSED_FILMS = """entries AS (
    SELECT if(regexp_full_match(f[1], ' *[0-9]{1,18} *'), f[1], NULL)::BIGINT AS movie_id,
           coalesce(f[2], '') AS title, coalesce(array_to_string(f[3:], '::'), '') AS genres
    FROM (SELECT split(line, '::') AS f FROM movie_lines))"""

# `archived`, the valid ratings, and `catalogue`, with one entry per movie.
ARCHIVE = f"""{PARSED_RATINGS}, {PARSED_FILMS},
    archived AS MATERIALIZED (SELECT {RATING_COLUMNS} FROM parsed WHERE bad_line IS NULL),
    catalogue AS (SELECT DISTINCT ON (movie_id) * FROM entries ORDER BY title, genres)"""
