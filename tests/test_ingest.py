from __future__ import annotations

from pathlib import Path

import pytest

from halfstar.plans import ingest
from tests.support import Stopped, sort_rows, rows_of, count_rows_read, stop_at_commit

VALID_LINES = {
    "1::2::3.5::1000": (1, 2, 3.5, 1000),
    " 007 :: 3 ::05.00:: -0042 ": (7, 3, 5.0, -42),
    "999999999999999999::4::0.5::9999999999": (
        999_999_999_999_999_999,
        4,
        0.5,
        9_999_999_999,
    ),
    "0::99::4.123::0": (0, 99, 4.123, 0),
}

# Synthetic invalid lines, each with a single defect.
BAD_LINES = [
    "",
    "   ",
    "user::movie::rating::time",
    "1::2::3",
    "1::2::3::4::",
    "1:::2::3::4",
    "1,2,3,4",
    '"1"::2::3::4',
    "1::2::NaN::4",
    "1::2::3,5::4",
    "1::2::3.::4",
    "1::2::.5::4",
    "1::2::0.49::4",
    "1::2::5.01::4",
    "1::2::10::4",
    "-1::2::3::4",
    "1::2::3::+4",
    "1\t::2::3::4",
    "1::2::3::15000548920",
    "1234567890123456789::2::3::4",
    "١::2::3::4",
    "1::2::3::4 ",
    "1::2::3::4" * 2000,
]

CATALOGUE_LINES = {
    '2::"Quoted" Tale, The (1999)::Drama': (2, '"Quoted" Tale, The (1999)', "Drama"),
    "3::a::b::c": (3, "a", "b::c"),
    " 3 ::Z: Y \\ ::x": (3, "Z: Y \\ ", "x"),
    "4": (4, "", ""),
    "5:::odd": (5, ":odd", ""),
    "x::bad id::Drama": (None, "bad id", "Drama"),
    "1234567890123456789::long id::": (None, "long id", ""),
    "": (None, "", ""),
}


def write_lines(path: Path, lines) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def lines_in(folder: Path) -> list[str]:
    text = "".join(file.read_text(encoding="utf-8") for file in folder.glob("*.txt"))
    return sorted(text.split("\n")[:-1])


@pytest.fixture
def rating_files(tmp_path):
    write_lines(tmp_path / "in" / "old" / "ratings.txt", [*VALID_LINES, *BAD_LINES])
    write_lines(tmp_path / "in" / "new" / "ratings.txt", VALID_LINES)
    return str(tmp_path / "in")


@pytest.fixture
def catalogue_file(tmp_path):
    return write_lines(tmp_path / "catalogue.txt", [*CATALOGUE_LINES, "4"])


def test_ingest_quarantines_invalid_lines_and_is_idempotent(
    spark, rating_files, tmp_path
):
    for _ in range(2):
        result = ingest.ingest_ratings(spark, rating_files, str(tmp_path / "out"))
    assert rows_of(result.ratings) == sort_rows(2 * list(VALID_LINES.values()))
    assert rows_of(result.quarantine) == sort_rows((line,) for line in BAD_LINES)
    assert lines_in(Path(result.quarantine_folder)) == sorted(BAD_LINES)
    parquet_rows = rows_of(spark.read.parquet(result.ratings_folder))
    assert parquet_rows == [(*row, None) for row in rows_of(result.ratings)]
    assert len(list(tmp_path.glob("out/*/part-*"))) == 2

    write_lines(tmp_path / "in" / "newer.txt", VALID_LINES)
    reloaded = ingest.ingest_ratings(spark, rating_files, str(tmp_path / "out"))
    assert rows_of(reloaded.ratings) == sort_rows(3 * list(VALID_LINES.values()))


def test_ingest_scans_input_once_for_both_tables(spark, tmp_path):
    lines = [*VALID_LINES] * 250 + BAD_LINES
    source = write_lines(tmp_path / "ratings.txt", lines)
    output = str(tmp_path / "out")
    assert count_rows_read(
        spark, lambda: ingest.ingest_ratings(spark, source, output)
    ) < 1.1 * len(lines)


@pytest.mark.parametrize(
    "lines", [[], list(VALID_LINES), BAD_LINES], ids=["none", "valid", "bad"]
)
def test_interrupted_ingest_resumes_with_empty_table(spark, tmp_path, lines):
    source = write_lines(tmp_path / "ratings.txt", lines)
    output = str(tmp_path / "out")
    with stop_at_commit("/ratings/"), pytest.raises(Stopped):
        ingest.ingest_ratings(spark, source, output)
    result = ingest.ingest_ratings(spark, source, output)
    assert rows_of(result.ratings) == sort_rows(
        VALID_LINES[line] for line in lines if line in VALID_LINES
    )
    assert rows_of(result.quarantine) == sort_rows(
        (line,) for line in lines if line in BAD_LINES
    )


def test_catalogue_ingest_preserves_all_lines(spark, catalogue_file, tmp_path):
    catalogue_df = ingest.ingest_catalogue(spark, catalogue_file, str(tmp_path / "out"))
    assert rows_of(catalogue_df) == sort_rows([*CATALOGUE_LINES.values(), (4, "", "")])


def test_enrichment_does_not_drop_or_duplicate_ratings(
    spark, rating_files, catalogue_file, tmp_path, either_join
):
    catalogue = {
        2: ('"Quoted" Tale, The (1999)', "Drama"),
        3: ("Z: Y \\ ", "x"),
        4: ("", ""),
    }
    expected = [
        (*row, *catalogue.get(row[1], (None, None))) for row in VALID_LINES.values()
    ]
    enriched_df = ingest.build_enriched(
        spark, rating_files, catalogue_file, str(tmp_path / "out")
    )
    assert rows_of(enriched_df) == sort_rows(2 * expected)


def test_tsv_conversion_keeps_same_named_files_separate(spark, rating_files, tmp_path):
    ingest.convert_files_to_tsv(spark, rating_files, str(tmp_path / "out"))
    actual = sorted(
        map(lines_in, tmp_path.glob("out/part-*/source=ratings.txt-*")), key=len
    )
    assert actual == [
        sorted(line.replace("::", "\t") for line in lines)
        for lines in (VALID_LINES, [*VALID_LINES, *BAD_LINES])
    ]
