"""Round trips through the raw-file readers, with small files written by the test."""

import datetime
import io
import os
import zipfile

from ventasol.operators.profiles import model_input_rows
from ventasol.plans.preparation import profiles_from_files
from ventasol.plans.profit import profits_from_archives
from ventasol.session import dataset_tag
from ventasol.sources.tables import SCHEMAS

PREAMBLE = [f"preamble line {i}" for i in range(1, 11)]


def test_profiles_from_files_of_both_editions(spark, tmp_path):
    folder, tables = tmp_path / "cf", tmp_path / "tables"
    folder.mkdir()
    text = "\n".join(PREAMBLE + ["Date,Hour,WS1,1982.0", "01.01.,1,0.25,x", "01.01.,2,1.2,"])
    for name in ("QA00_CapacityFactors_LFSolarPV_2033.CSV", "PECD_LFSolarPV_2033_QA00_edition 2023.2.csv",
                 "QB00_CapacityFactors_LFSolarPV_2033.csv", "PECD_LFSolarPV_2035_QA00_edition 2023.csv", "QA00 copy.csv"):
        (folder / name).write_text(text)
    (folder / "PECD_LFSolarPV_2033_QC00_edition 2023.csv").write_text("cut off")
    links = [("A", "LFSolarPV", 1, None, None, ["QA00", "QC00"], None)]
    spark.createDataFrame(links, SCHEMAS["zone_links"]).write.parquet(str(tables / "zone_links.parquet"))
    got = sorted(tuple(r) for r in profiles_from_files(spark, str(folder), str(tables)).collect())
    want = [("QA00", "LFSolarPV", "1982", 1, None), ("QA00", "LFSolarPV", "1982", 2, None),
            ("QA00", "LFSolarPV", "WS1", 1, 0.75), ("QA00", "LFSolarPV", "WS1", 2, -0.2)]
    assert got == [(edition, *w) for edition in (2023, 2024) for w in want]
    report = lambda name: sorted(tuple(r) for r in spark.read.parquet(
        f"{spark.conf.get('ventasol.workspace')}/runs/{dataset_tag(str(tables))}/profiles_from_files/*/{name}").collect())
    assert report("missing_source_zones") == [(2024, "QC00", "LFSolarPV")]
    assert report("unread_files") == [("PECD_LFSolarPV_2033_QC00_edition 2023.csv", "no data lines"), ("QA00 copy.csv", "unknown name")]


def region_record(region, hour, price, year=2033, n_fields=54):
    fields = ["1003", str(region), "1", str(year), str(hour), str(price), "0", "2.5"] + ["0"] * (n_fields - 8)
    fields[53 if n_fields > 53 else -1] = "1.5"
    return ";".join(fields[:n_fields])


def plant_record(plant, hour, dispatch, year=2033):
    fields = ["1003", str(plant), "2", str(year), str(hour)] + ["0"] * 18
    fields[10], fields[12], fields[13] = "-3.5", "100", str(dispatch)
    return ";".join(fields)


def test_profits_from_archives_go_on_without_absent_ones(spark, tmp_path):
    folder, tables = tmp_path / "archives" / "WS7", tmp_path / "tables"
    folder.mkdir(parents=True)
    with zipfile.ZipFile(folder / "model_a_WS7.zip", "w") as z:
        # Capacity 2 MW and cost -5: margins (80 - 5) * 100 and (40 - 5) * 50; the third hour has no price.
        plants = [f"1003;11;1;2031;{h};0;0;0;0;0;-5;0;2;{d}" for h, d in ((1, 100), (2, 50), (3, 70))]
        z.writestr("x/SQLLoader_KWResults_2031_0_1.dat", "\n".join(PREAMBLE + plants))
        z.writestr("x/SQLLoader_RegResults_2031_0_1.dat", "\n".join(PREAMBLE + [region_record(1, 1, 76, 2031), region_record(1, 2, 36, 2031)]))
    (folder / "model_b_WS7.zip").write_bytes(b"not an archive")
    rows = {"plants": [(11, "pv_2033_qa", 1, True)], "regions": [(1, "A")], "low_cut": [(1, 0, 2031, h, 1.0) for h in (1, 2, 3)]}
    for name, values in rows.items():
        spark.createDataFrame(values, SCHEMAS[name]).write.parquet(str(tables / f"{name}.parquet"))
    got = profits_from_archives(spark, str(tmp_path / "archives"), str(tables), ["WS7", "WS8"])
    assert [tuple(r) for r in got.collect()] == [("WS7", 2031, 11, 1, 4.6)]
    report = spark.read.parquet(f"{spark.conf.get('ventasol.workspace')}/runs/{dataset_tag(str(tables))}/profits_from_archives/*/archive_problems")
    assert {(r.scenario, r.part) for r in report.collect()} == {("WS7", "b"), ("WS8", "a"), ("WS8", "b")}


def write_xlsx(path, sheets):
    """A minimal workbook: shared strings for text, numbers inline; sheets maps name -> list of rows."""
    strings, index = [], {}

    def cell(ref, v):
        if v is None:
            return ""
        if isinstance(v, str):
            if v not in index:
                index[v] = len(strings)
                strings.append(v)
            return f'<c r="{ref}" t="s"><v>{index[v]}</v></c>'
        return f'<c r="{ref}"><v>{v}</v></c>'

    parts = {}
    for i, (name, rows) in enumerate(sheets.items(), start=1):
        body = "".join(
            f'<row r="{r}">' + "".join(cell(f"{chr(65 + c)}{r}", v) for c, v in enumerate(row)) + "</row>"
            for r, row in enumerate(rows, start=1))
        parts[f"xl/worksheets/sheet{i}.xml"] = (
            '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
            f"<sheetData>{body}</sheetData></worksheet>")
    sheet_list = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(sheets, start=1))
    parts["xl/workbook.xml"] = (
        '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
        f"<sheets>{sheet_list}</sheets></workbook>")
    rels = "".join(f'<Relationship Id="rId{i}" Type="worksheet" Target="worksheets/sheet{i}.xml"/>'
                   for i in range(1, len(sheets) + 1))
    parts["xl/_rels/workbook.xml.rels"] = (
        f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
    sst = "".join(f"<si><t>{s}</t></si>" for s in strings)
    parts["xl/sharedStrings.xml"] = (
        f'<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">{sst}</sst>')
    with zipfile.ZipFile(path, "w") as z:
        for name, xml in parts.items():
            z.writestr(name, xml)


def test_workbook_cells_to_actuals(spark, tmp_path):
    from ventasol.sources import workbooks

    folder = tmp_path / "wb"
    folder.mkdir()
    # made-up observed profiles: a leading empty row, two hours, a trailer row, one missing value
    write_xlsx(folder / "actuals.xlsx", {
        "PV_Vektor": [["QA00", "2016"], [None, None], [0.9, 0.8], [0.7, None], [0.95, 0.85]],
        "Onshore_Vektor": [["1_QA_ShpB"], [None], [0.5]],
    })
    cells = workbooks.read_workbook_cells(spark, str(folder))
    actuals = workbooks.actuals_from_cells(cells)
    got = sorted(tuple(r) for r in actuals.collect())
    assert got == [("Onshore_Vektor", "1_QA_ShpB", 1, 0.5), ("PV_Vektor", "2016", 1, 0.8),
                   ("PV_Vektor", "2016", 3, 0.85), ("PV_Vektor", "QA00", 1, 0.9), ("PV_Vektor", "QA00", 2, 0.7),
                   ("PV_Vektor", "QA00", 3, 0.95)]
    only_pv = workbooks.read_workbook_cells(spark, str(folder), sheets=["PV_Vektor"])
    assert {r["sheet"] for r in only_pv.collect()} == {"PV_Vektor"}


def test_unpivot_keeps_missing_cells(spark):
    from ventasol.operators.profiles import unpivot_scenarios

    wide = spark.createDataFrame([(1, 0.5, None)], "hour int, WS1 double, WS2 double")
    got = sorted(tuple(r) for r in unpivot_scenarios(wide, ["hour"]).collect())
    assert got == [(1, "WS1", 0.5), (1, "WS2", None)]


def test_zone_plant_label(spark):
    from ventasol.functions import zone_plant_label

    df = spark.createDataFrame([("QA00", "a"), ("QA00", "b"), ("ES00", None)], "zone string, shape string")
    got = [r[0] for r in df.select(zone_plant_label("zone", 2033, "shape")).collect()]
    assert got == ["qa00_2033_qa00_shape_a", "qa00_2033_qa00", "es00_2033_es00"]
