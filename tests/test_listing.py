from creditloom.sources.export_folder import load_export_folder
from creditloom.sources.exports import load_report
from creditloom.storage import listing
from tests.support.odd_rows import make_json_record


def test_single_listing_finds_hidden_and_empty_exports(spark, tmp_path, monkeypatch):
    (tmp_path / "day").mkdir()
    for name, body in {
        "a.json": f"[{make_json_record()}]",
        "b.json": "",
        "_c.json": "[]",
        "_d.json": "",
    }.items():
        (tmp_path / "day" / name).write_text(body)
    listed_patterns = []
    original_levels = listing._levels

    def levels_spy(session, pattern, *args):
        listed_patterns.append(pattern)
        return original_levels(session, pattern, *args)

    monkeypatch.setattr(listing, "_levels", levels_spy)
    report = load_report(load_export_folder(spark, str(tmp_path))).collect()
    statuses = {row["file_name"].rpartition("/")[2]: row["status"] for row in report}
    assert statuses == {
        "a.json": "loaded",
        "b.json": "malformed",
        "_c.json": "hidden",
        "_d.json": "hidden",
    }
    assert listed_patterns.count(str(tmp_path)) == 1
