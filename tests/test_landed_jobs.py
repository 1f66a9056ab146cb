"""Tests for ingesting landed files with schema drift and building lookups whose columns can come from either input."""

from pathlib import Path

from partyloom.definitions import sql_definition
from partyloom.jobs import ingest
from partyloom.jobs.ingest import LandedTables, ingest_landed_files
from partyloom.jobs.landed_lookups import landed_lookup
from partyloom.schema import INPUT_COLUMNS
from tests.support import assert_matches_sql, collect_multiset, write_tables, values
from tests.worked_example import FILES


def write_landing_tables(
    folder: Path, files: dict[tuple[str, str], str], **manifests: list[str]
) -> str:
    lines = [
        (*file, line_no, line)
        for file, text in files.items()
        for line_no, line in enumerate(text.splitlines(), 1)
    ]
    manifest_rows = [
        (name, line_no, line)
        for name, folders in manifests.items()
        for line_no, line in enumerate(folders, 1)
    ]
    return write_tables(folder, landing_lines=lines, manifests=manifest_rows)


def test_reruns_ingest_new_files_exactly_once_and_evolve_schema(
    spark, tmp_path, stop_at
):
    files = {(name, "0.csv"): text for name, text in FILES.items()} | {
        ("domain_codes", "0.csv"): "IABC,NAMEABC\n1,a"
    }
    new_files = {
        ("domain_codes", "1.csv"): 'nameabc,Folder,"É, é",,iabc,IABC\nb,f,e,,2,3',
        ("contacts", "1.csv"): "",
    }
    manifests = {"sound": list(FILES), "short": list(FILES)[:2]}
    first_dir = write_landing_tables(tmp_path / "1", files, **manifests)
    second_dir = write_landing_tables(tmp_path / "2", files | new_files, **manifests)
    output = tmp_path / "out"

    ingest_landed_files(spark, first_dir, str(output))
    with stop_at(ingest, "create_marker"):
        ingest_landed_files(spark, second_dir, str(output))
    ingest_landed_files(spark, second_dir, str(output))
    assert_matches_sql(
        ingest_landed_files(spark, second_dir, str(output)),
        sql_definition("ingest_landed_files"),
        second_dir,
    )

    codes = (
        LandedTables(spark, str(output))
        .table("domain_codes")
        .select("file_name", "line_no", "iabc", "`%66older`")
    )
    assert collect_multiset(codes) == {
        ("0.csv", 2, "1", None): 1,
        ("1.csv", 2, "2", "f"): 1,
    }
    assert [
        len(list((output / name).iterdir())) for name in ("domain_codes", "contacts")
    ] == [2, 1]
    assert values(
        spark.read.parquet(str(output / "refused")).select("manifest_name")
    ) == {"short": 5}


def test_lookup_resolves_columns_from_either_input(spark, tmp_path):
    leading_cols = ["group_noabc", "curr_cdabc", "org_seq_idabc"]
    other_cols = [
        name
        for name in INPUT_COLUMNS["group_lookup"]
        if name not in (*leading_cols, "mkt_segmntabc")
    ]
    header = ",".join(leading_cols + other_cols)
    files = {
        ("lookup", "0.csv"): f"{header.upper()},further\n G1 ,U ,7\nG2,V,8",
        (
            "master",
            "0.csv",
        ): "org_nmabc,org_stusabc,mkt_segmntabc\n U,ACTIVE,Micro\nV,active,Large",
        ("master", "1.csv"): "org_stusabc,org_nmabc\nACTIVE,U",
        ("usual", "0.csv"): FILES["master_orgs"],
    }
    base_folders = ["ignored"] * 5 + ["lookup"]
    manifests = {
        "moved": [*base_folders, "master"],
        "mixed": [*base_folders, "usual"],
        "short": base_folders,
    }
    lookup_df = landed_lookup(
        spark,
        write_landing_tables(tmp_path / "in", files, **manifests),
        str(tmp_path / "out"),
    )

    assert collect_multiset(
        lookup_df.select("manifest_name", *leading_cols, "mkt_segmntabc")
    ) == {
        ("moved", "G1", "U ", "7", "Micro"): 1,
        ("moved", "G1", "U ", "7", None): 1,
        ("moved", "G2", "V", "8", None): 1,
    }
    assert collect_multiset(spark.read.parquet(str(tmp_path / "out" / "unsound"))) == {
        ("mixed", (), ("mkt_segmntabc",), ("org_seq_idabc",)): 1,
        (
            "short",
            ("master_orgs",),
            ("mkt_segmntabc", "org_nmabc", "org_stusabc"),
            (),
        ): 1,
    }
