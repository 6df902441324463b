"""A stream of landed lines that arrive in pieces."""

from fixtures import enrich_case
from spokewise.operators.conform import TripBase
from spokewise.plans.enrich import enrich_base
from spokewise.streaming import trips as ST


def test_a_file_split_over_batches_is_handled_whole(spark, tmp_path):
    landing, source, folders = enrich_case(spark), f"{tmp_path}/source", ST.StreamFolders(f"{tmp_path}/job")
    lines = landing.file_lines
    stations = "path like '%Stations_b%'"
    pieces = [f"line_no >= 2 and not ({stations})", f"line_no = 1 and not ({stations})", f"line_no = 0 and not ({stations})", stations]
    seen = []
    for i, piece in enumerate(pieces):  # headers come last, and a station file after the trips
        lines.where(piece).coalesce(1).write.parquet(f"{source}/{i}")
        ST.run_stream(spark, f"{source}/*", landing, folders, ST.enrich_batch)
        seen.append(ST.enriched_result(spark, folders).count())
    want = enrich_base(TripBase(landing), with_extras=False)
    got = ST.enriched_result(spark, folders)
    assert seen == [0, 0, 0, 3]
    assert got.exceptAll(want).count() == 0 and got.count() == want.count()
