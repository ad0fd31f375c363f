import cProfile
import csv
import json
import random
import re
from contextlib import nullcontext
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as st

from cardmart.sources.csv_files import read_csv, write_csv
from cardmart.sources.csv_lines import ingest_transactions_csv, rejected_csv_lines
from cardmart.sources.json_documents import (
    convert_label_json,
    convert_mcc_json,
    read_mcc_file,
)
from cardmart.sources.json_outline import (
    MalformedJsonError,
    JsonStructureParser,
    ParserState,
    compute_state_transitions,
)
from cardmart.sources.label_file import (
    convert_label_file,
    load_label_file,
    read_label_file,
)
from cardmart.sources.tables import VersionedTable
from tests.awkward import CSV_LINE_CASES
from tests.support import (
    assert_same_rows,
    make_dataframe,
    read_latest_report,
    write_extract,
)

# Synthetic edge-case and malformed JSON documents.
LABEL_BODIES = [
    '{"target": {"1": "Yes", "2": "No", "1": "No", "002": "Yes", "x": "Yes", "": "Yes", "-3": "Yes"}}',
    '\n{ "about": {"9": "Yes"}, "target" : { "4" : "\\u0059es", "5": null, "6": true, "7": ["Yes"] }, "z": 1 }\n',
    '{"target": {"123456789012345678": "Yes ", "1234567890123456789": "Yes", "8\\n": "Yes", "٨": "Yes"}}',
    '{"target": {}}',
    '{"target": {"1": "Yes", "2": "N',
    '{"target": {"1": "Yes"}} trailing',
    '{"target": {"1": "Yes"}}}',
    '{"target": {"1": "Yes"}}, {"target": {"2": "Yes"}}',
    '{"target": {"1": "Yes",}}',
    "{'target': {'1': 'Yes'}}",
    '[{"target": {"1": "Yes"}}]',
    '{"target": "Yes"}',
    '{"target": null}',
    '{"1": "Yes"}',
    "",
]
MCC_BODIES = [
    '{"8000": "b", "815": "caf\\u00e9, \\"{x}\\"", "0742": null, "8000": " last ", '
    + '"5": 12, "6": {"a": "b"}, "7": "12"}',
    '{"": "", "é": "true", "z": true}',
    '{"1": {"a": 1, "a": 2}, "2": "x", "3": ["s", {"s": "s"}], "4": "\\\\", "5": "{\\"a\\": 1}"}',
    "{}",
    '{"1": "cut',
    '{"1": "a"} {"2": "b"}',
    '["1"]',
    "null",
]


def make_documents(bodies):
    return [{"doc_id": doc_id, "body": body} for doc_id, body in enumerate(bodies)]


def parse_json_objects(data_dir, table):
    for document in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist():
        try:
            content = json.loads(document["body"], object_pairs_hook=tuple)
        except ValueError:
            continue
        if isinstance(content, tuple):
            yield document["doc_id"], content


def read_csv_rows(directory):
    files = [
        list(csv.reader(path.open(newline="")))
        for path in sorted(Path(directory).rglob("*.csv"))
    ]
    return {tuple(rows[0]) for rows in files}, [
        tuple(row) for rows in files for row in rows[1:]
    ]


@pytest.fixture(params=["made up", "delivered"])
def documents_dir(request, tmp_path, medium_dir):
    if request.param == "delivered":
        return medium_dir
    return write_extract(
        tmp_path / "in",
        label_documents=make_documents(LABEL_BODIES),
        mcc_documents=make_documents(MCC_BODIES),
    )


def test_convert_label_json_matches_stdlib_parser(spark, documents_dir, tmp_path):
    expected, valid_count = {}, 0
    for doc_id, members in parse_json_objects(documents_dir, "label_documents"):
        target = dict(members).get("target")
        if isinstance(target, tuple):
            valid_count += 1
            expected |= {
                (doc_id, int(k)): int(v == "Yes")
                for k, v in target
                if re.fullmatch("[0-9]{1,18}", k)
            }
    result = convert_label_json(spark, documents_dir, str(tmp_path))
    assert_same_rows(
        result.collect(), [(*key, is_fraud) for key, is_fraud in expected.items()]
    )

    report = read_latest_report(tmp_path, "fraud_labels")
    headers, rows = read_csv_rows(report["folder"])
    assert headers == {("transaction_id", "is_fraud")}
    assert sorted(rows) == sorted(
        (str(key[1]), str(is_fraud)) for key, is_fraud in expected.items()
    )
    assert report["rows_written"] == len(expected)
    document_count = pq.read_metadata(
        f"{documents_dir}/label_documents.parquet"
    ).num_rows
    assert report["unusable_documents"] == document_count - valid_count


def test_convert_mcc_json_matches_stdlib_parser(spark, documents_dir, tmp_path):
    expected = [
        (doc_id, code, text if isinstance(text, str) else None, position)
        for doc_id, members in parse_json_objects(documents_dir, "mcc_documents")
        for position, (code, text) in enumerate(sorted(dict(members).items()), 1)
    ]
    assert_same_rows(
        convert_mcc_json(spark, documents_dir, str(tmp_path)).collect(), expected
    )
    first_doc_id = expected[0][0]
    headers, rows = read_csv_rows(
        f"{read_latest_report(tmp_path, 'mcc_codes')['folder']}/doc_id={first_doc_id}"
    )
    assert headers == {("mcc_code", "mcc_description")}
    assert rows == [
        (code, text or "")
        for doc_id, code, text, _ in expected
        if doc_id == first_doc_id
    ]


def test_read_mcc_file_raises_on_malformed_json(spark, tmp_path):
    (tmp_path / "codes.json").write_text('{"5812": "Din')
    with pytest.raises(Exception, match="Unusable category file"):
        read_mcc_file(spark, str(tmp_path / "codes.json")).collect()


@pytest.mark.parametrize("separator", [",", " ,\n  "])
def test_convert_label_file_preserves_entries_across_split_boundaries(
    spark, settings, tmp_path, separator
):
    # Synthetic label values that could be misparsed as additional entries.
    labels = [
        "Yes",
        "Yes",
        "No",
        None,
        "",
        "Yes,",
        'a,"5": "Yes"',
        "x,",
        "}},",
        "\\",
        '{"target": {"6": "Yes"',
        "é",
    ]
    rng = random.Random(5)
    entries = [
        (rng.choice([rng.randrange(-9, 300), 2**63 - 1]), rng.choice(labels))
        for _ in range(2000)
    ]
    members = [f'"{key}": {json.dumps(label)}' for key, label in entries] + [
        '"no id": "Yes"',
        '"400": "\\u0059es"',
    ]
    path = tmp_path / "labels.json"
    path.write_text('{"target": {' + separator.join(members) + "}}\n")
    settings("spark.sql.files.maxPartitionBytes", "1009")

    expected = [
        (key, int(label == "Yes"))
        for key, label in dict([*entries, (400, "Yes")]).items()
    ]
    assert_same_rows(
        convert_label_file(spark, str(path), str(tmp_path)).collect(), expected
    )
    assert read_latest_report(tmp_path, "convert_label_file")["rows_written"] == len(
        expected
    )


@pytest.mark.parametrize(
    ("text", "verdicts"),
    [
        (
            '{"a":{"1":0,"8":"Yes"}, "target":{"2":"Yes","3":"No"}, "b":{"x":0,"3":"Yes"}, "4":2}',
            {2: 1, 3: 0},
        ),
        (
            '{"target": {"1": {"7": "Yes", "8": "Yes", "9": 0}, "2": ["Yes", "Yes"], "3": "Yes"}}',
            {1: 0, 2: 0, 3: 1},
        ),
        (
            '{"target": {"1": "Yes", "2": "Yes"}, "target": {"3": "Yes"}, "a": {"target": {"4": 0, "5": 0}}}',
            {3: 1},
        ),
        ('\ufeff {"target": {}, "version": 2}\n', {}),
    ],
)
def test_read_label_file_returns_only_target_entries(spark, tmp_path, text, verdicts):
    (tmp_path / "labels.json").write_text(text)
    assert (
        dict(read_label_file(spark, str(tmp_path / "labels.json")).collect())
        == verdicts
    )


def test_commas_and_nested_values_are_validated_on_executors(spark, settings, tmp_path):
    # Synthetic label values, most of which span multiple comma-delimited fragments.
    labels = [
        "Yes",
        "Yes, or no",
        {"x": 0, "1": "Yes", "9999": "Yes", "y,z": [1, 2]},
        ["Yes", {"a": 0, "2": "Yes"}],
    ]
    target = {str(txn_id): labels[txn_id % 4] for txn_id in range(400)}
    target |= {
        "400": "{[," * 900,
        "a," * 900: "Yes",
        "401": dict.fromkeys(range(500), "Yes"),
    }
    path = tmp_path / "labels.json"
    path.write_text(
        json.dumps(
            {
                "before": list(range(900)),
                "target": target,
                "z": dict.fromkeys(range(300), "Yes"),
            }
        )
    )
    settings("spark.sql.files.maxPartitionBytes", "1009")

    with cProfile.Profile() as driver_profile:
        fraud_flags = dict(read_label_file(spark, str(path)).collect())
    assert fraud_flags == {
        txn_id: txn_id % 4 == 0 and txn_id < 400 for txn_id in range(402)
    }
    assert not any(
        call.code is JsonStructureParser.feed.__code__
        for call in driver_profile.getstats()
    )


def test_load_label_file_rejects_corrupt_input_and_keeps_previous_labels(
    spark, settings, tmp_path
):
    settings("spark.sql.files.maxPartitionBytes", "1009")
    table = VersionedTable(spark, str(tmp_path / "labels"))
    entries = b"".join(b'"%d": "No", ' % n for n in range(200))

    def make_payload(middle=b"", end=b'"200": "Yes"}}'):
        return b'{"target": {' + entries + middle + entries + end

    # Every payload except the first is intentionally corrupt.
    bad_entries = [
        b'"3": "Yes" "4": "Yes",',
        b"garbage,",
        b",",
        b'"3": "Ye,',
        b'"3": "\xff",',
        b'"3": 01,',
        b'"3": [,',
    ]
    payloads = [
        make_payload(),
        *map(make_payload, bad_entries),
        make_payload(end=b'"1": "No"'),
        make_payload() + b",",
        b'{"1": "Yes"}',
        b"",
    ]
    for index, content in enumerate(payloads):
        (tmp_path / f"{index}.json").write_bytes(content)
        assert load_label_file(
            table, str(tmp_path / f"{index}.json"), str(tmp_path)
        ) == (index == 0)
        assert ("reason" in read_latest_report(tmp_path, "load_label_file")) == (
            index > 0
        )
    assert dict(table.read().collect()) == {n: n == 200 for n in range(201)}


VALID_JSON = '{"a": [1, {"b": "x,\\",y"}, [], -0.5e3], "target": {"1": "Yes", "2": {}, "3": null}, "c": true}'


@search(max_examples=2000, deadline=None)
@given(
    st.integers(0, len(VALID_JSON)),
    st.integers(0, 4),
    st.text('{}[],:"\\ 1e', max_size=3),
)
def test_structure_validation_matches_stdlib_parser(start, delete_count, inserted_text):
    text = VALID_JSON[:start] + inserted_text + VALID_JSON[start + delete_count :]
    try:
        content = json.loads(text)
        is_valid = isinstance(content, dict) and isinstance(content.get("target"), dict)
    except ValueError:
        is_valid = False

    parser = JsonStructureParser("target")
    with nullcontext() if is_valid else pytest.raises(MalformedJsonError):
        for position, fragment in enumerate(text.split(",")):
            parser.feed(position, fragment)
        parser.member_spans()


@search(max_examples=2000, deadline=None)
@given(
    st.integers(0, len(VALID_JSON)),
    st.integers(0, 4),
    st.text('{}[],:"\\ 1e', max_size=3),
    st.integers(1, 4),
)
def test_chunked_parsing_matches_single_pass(
    start, delete_count, inserted_text, chunk_size
):
    fragments = (
        VALID_JSON[:start] + inserted_text + VALID_JSON[start + delete_count :]
    ).split(",")

    def parse_in_chunks(chunk_size):
        merged_parser = JsonStructureParser("target")
        state = None
        try:
            for offset in range(0, len(fragments), chunk_size):
                chunk, chunk_parser = fragments[
                    offset : offset + chunk_size
                ], JsonStructureParser("target", state)
                for position, fragment in enumerate(chunk, offset):
                    chunk_parser.feed(position, fragment)
                merged_parser.extend(chunk_parser.summary())
                state = (state or ParserState()).after(compute_state_transitions(chunk))
            return merged_parser.member_spans()
        except MalformedJsonError as error:
            return str(error)

    assert parse_in_chunks(chunk_size) == parse_in_chunks(len(fragments))


def test_csv_round_trip_resolves_columns_by_name(spark, tmp_path):
    texts = [
        'Bad PIN,"No" Funds',
        " padded ",
        "back\\slash\\",
        "#hash",
        "two\nlines",
        "Zürich",
        None,
    ]
    source_df = make_dataframe(
        spark,
        "text string, extra int, id bigint",
        *((text, 0, n) for n, text in enumerate(texts)),
    )
    write_csv(source_df, str(tmp_path / "csv"))
    result_df = read_csv(
        spark, str(tmp_path / "csv"), {"id": "bigint", "text": "string"}, multiline=True
    )
    assert_same_rows(result_df.collect(), enumerate(texts))


@pytest.mark.parametrize(
    "text",
    ["id,text\nx,a\n", "id,text\n1,a,surplus\n", "id,text\n1\n", "id,other\n1,a\n"],
)
def test_read_csv_raises_on_malformed_input(spark, tmp_path, text):
    (tmp_path / "in.csv").write_text(text)
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE|lacks the columns"):
        read_csv(
            spark, str(tmp_path / "in.csv"), {"id": "bigint", "text": "string"}
        ).select("id").collect()


def test_each_line_is_skipped_rejected_or_accepted(spark, awkward_dir, tmp_path):
    reasons = {
        line_id: reason for line_id, (_, reason) in enumerate(CSV_LINE_CASES) if reason
    }
    assert (
        dict(
            rejected_csv_lines(spark, awkward_dir).select("line_id", "reason").collect()
        )
        == reasons
    )
    staged = {
        row.line_id: row
        for row in ingest_transactions_csv(spark, awkward_dir, str(tmp_path)).collect()
    }
    assert (staged[2].merchant_city, staged[2].error_category) == (
        'St. "Made", Up',
        "Bad PIN,No Funds",
    )
    assert read_latest_report(tmp_path, "ingest_transactions_csv") == {
        "accepted": len(CSV_LINE_CASES) - len(reasons),
        "rejected": len(reasons),
        "skipped": 2,
        "lines": len(CSV_LINE_CASES) + 2,
    }
