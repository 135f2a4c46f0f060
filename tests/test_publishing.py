"""Publishing click files as they arrive. All clicks are made up for the tests."""

import json

from clickpaths.streaming.ingest import finish
from clickpaths.streaming.publish import PublishSettings, publish_lines, read_click_files, read_message_archive


def click(user, page, **more):
    return json.dumps({"epochtime": "1749000000000", "userid": user, "pageid_target": page, "case_status": "true", **more})


def published(spark, settings):
    return sorted((row.key, json.loads(row.value)["pageid_target"], row.partition) for row in read_message_archive(spark, settings.archive).collect())


def test_new_files_are_published_once_and_by_key(spark, tmp_path):
    files = tmp_path / "files"
    files.mkdir()
    settings = PublishSettings("clicks", f"{tmp_path}/checkpoint", archive=f"{tmp_path}/topic", trigger="1 second")
    (files / "clickstreams-1.json").write_text("\n".join([click("07", "1"), click(" 8", "+2"), click("x", "3"), "{bad", "", click(7, "4")]) + "\n")
    (files / "other.json").write_text(click("1", "1") + "\n")
    finish(publish_lines(read_click_files(spark, str(files)), settings, once=True), 120)
    first = published(spark, settings)
    assert [row[:2] for row in first] == [("7", "1"), ("7", "4"), ("8", "2")] and first[0][2] == first[1][2]

    # Stopped and started again, the stream goes on with the files that came meanwhile.
    (files / "clickstreams-2.json").write_text(click("7", "5", ua="é") + "\n" + click("7", "5") + "\n")
    query = publish_lines(read_click_files(spark, str(files)), settings)
    try:
        query.processAllAvailable()
        (files / "clickstreams-3.json").write_text(click("8", "6") + "\n")
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    found = published(spark, settings)
    assert [row[:2] for row in found] == [("7", "1"), ("7", "4"), ("7", "5"), ("7", "5"), ("8", "2"), ("8", "6")]
    assert len({row[::2] for row in found}) == 2


def test_message_values_hold_typed_text(spark, tmp_path):
    lines = tmp_path / "clickstreams-1.json"
    lines.write_text(click("+007", "nowhere", case_status=False, extra=1) + "\n")
    settings = PublishSettings("clicks", f"{tmp_path}/checkpoint", archive=f"{tmp_path}/topic")
    finish(publish_lines(read_click_files(spark, str(tmp_path)), settings, once=True), 120)
    assert json.loads(read_message_archive(spark, settings.archive).first().value) == {
        "epochtime": "1749000000000", "userid": "7", "case_status": "False"}
