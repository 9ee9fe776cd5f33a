"""Tests for NAV API response handling. All bodies, including the malformed ones, are synthetic."""

from pathlib import Path

import pytest

from fundloom.jobs.nav_fetches import PriceHistory, land_payloads
from fundloom.operators import payloads
from fundloom.session import get_checkpoint_dir, working_table
from fundloom.sources import files
from tests.helpers import (
    day,
    make_nav_payload,
    make_price_history,
    read_csv_parts,
    collect_rows,
    table,
)

VALID_QUOTE_JSON = '{"date": "01-01-2024", "nav": "10.5"}'

RESPONSE_BODIES = {
    "usable": [f'{{"data": [{VALID_QUOTE_JSON}]}}', ' {\n"data" : [{}], "meta": [1]} '],
    "empty": [
        "{}",
        '{"data": null}',
        '{"data": []}',
        f'{{"Data": [{VALID_QUOTE_JSON}]}}',
    ],
    "malformed": [
        None,
        "",
        "null",
        "<html>Error</html>",
        f'{{"data": [{VALID_QUOTE_JSON}]',
        f'{{"data": [{VALID_QUOTE_JSON}]}} trailing',
        f'{{"data": [{VALID_QUOTE_JSON}]}}]}}',
        f'[{{"data": [{VALID_QUOTE_JSON}]}}]',
        f'{{"data": [{VALID_QUOTE_JSON}]}}],"x":[1',
        "{},{}",
        "{'data': []}",
        '{"data": {}}',
        '{"data": "none"}',
        '{"data": [1]}',
        '{"data": [{}, null]}',
        '{"data": [{"nav": 012}]}',
        '{"data": [{"nav": 1.}]}',
    ],
}


def make_payloads_df(spark, *fetches):
    return table(spark, "nav_payloads", fetches)


@pytest.mark.parametrize("outcome", RESPONSE_BODIES)
def test_parse_fetches_classifies_response_bodies(spark, outcome):
    fetches = [
        make_nav_payload(fetch_id, body)
        for fetch_id, body in enumerate(RESPONSE_BODIES[outcome])
    ]
    actual = collect_rows(
        payloads.parse_fetches(make_payloads_df(spark, *fetches)), "fetch_id", "outcome"
    )
    assert actual == [(fetch_id, outcome) for fetch_id in range(len(fetches))]


def test_error_or_missing_http_status_fails_fetch_despite_valid_body(spark):
    body = {"01-01-2024": "1"}
    statuses = {1: 200, 3: 500, 2: None}
    input_df = make_payloads_df(
        spark,
        *[
            make_nav_payload(n, body, http_status=status)
            for n, status in statuses.items()
        ],
    )
    outcomes = payloads.summarise_fetch_outcomes(payloads.parse_fetches(input_df))
    assert collect_rows(outcomes, "n_failed", "n_usable", "last_outcome") == [
        (2, 1, "failed")
    ]


def test_quotes_require_valid_date_and_positive_plain_decimal_price(spark):
    prices = ["N.A.", "0.000", "-1", "1e2", " 1", "1.", None]
    invalid_quotes = {f"0{n}-02-2024": nav for n, nav in enumerate(prices, start=1)} | {
        "31-02-2024": "1"
    }
    input_df = make_payloads_df(
        spark,
        make_nav_payload(1, invalid_quotes),
        make_nav_payload(2, f'{{"data": [5, {VALID_QUOTE_JSON}]}}'),
    )
    elements = payloads.parse_elements(payloads.parse_fetches(input_df))
    assert collect_rows(
        payloads.filter_valid_quotes(elements), "fetch_id", "date", "nav"
    ) == [(2, day(1), 10.5)]
    assert collect_rows(
        payloads.summarise_skipped_content(elements), "fetch_id", "n_skipped"
    ) == [(1, 8), (2, 1)]


def test_landing_overwrites_only_scheme_partitions_with_usable_response(
    spark, tmp_path
):
    first_batch = make_payloads_df(
        spark,
        make_nav_payload(1, {"old": "1"}),
        make_nav_payload(2, {"kept": "2"}, scheme_code=8),
    )
    second_batch = make_payloads_df(
        spark,
        make_nav_payload(5, {" odd, text": "N.A.", "": None}, hour=1),
        make_nav_payload(4, {"same hour, lower id": "1"}, hour=1),
        make_nav_payload(6, "{}", hour=2),
        make_nav_payload(7, None, hour=2, scheme_code=8),
    )
    land_payloads(first_batch, str(tmp_path))
    assert collect_rows(land_payloads(second_batch, str(tmp_path))) == [
        (None, None, "Seven", 7),
        (" odd, text", "N.A.", "Seven", 7),
        ("kept", "2", "Seven", 8),
    ]
    assert read_csv_parts(tmp_path / "nav_by_scheme/scheme=8") == [
        {"date": "kept", "nav": "2", "scheme_name": "Seven", "scheme_code": "8"}
    ]
    skipped = read_csv_parts(tmp_path / "skipped_answers.csv")
    assert sorted(row["outcome"] for row in skipped) == ["empty", "malformed"]


def test_landing_returns_no_rows_without_usable_responses(spark, tmp_path):
    assert (
        collect_rows(
            land_payloads(
                make_payloads_df(spark, make_nav_payload(1, "{}")), str(tmp_path)
            )
        )
        == []
    )


@pytest.mark.parametrize(
    "order", [(0, 1), (1, 0, 1)], ids=["in_order", "reversed_and_repeated"]
)
def test_merge_is_idempotent_and_order_independent(spark, tmp_path, order):
    batches = [
        [
            make_nav_payload(
                9, {"02-01-2024": "99", "03-01-2024": "98", "04-01-2024": "40"}
            ),
            make_nav_payload(8, None),
        ],
        [
            make_nav_payload(1, {"02-01-2024": "20"}, hour=1),
            make_nav_payload(2, {"03-01-2024": "31"}, hour=1),
        ],
    ]
    for batch_index in order:
        history = PriceHistory(spark, str(tmp_path))
        history.start_from(make_price_history(spark, {7: [10, 20, 30]}))
        history.merge(make_payloads_df(spark, *batches[batch_index]))
    assert collect_rows(history.read()) == [
        (7, day(1), 10.0, "unchanged", None),
        (7, day(2), 20.0, "unchanged", 1),
        (7, day(3), 31.0, "updated", 2),
        (7, day(4), 40.0, "inserted", 9),
    ]
    assert collect_rows(history.skipped.read(), "fetch_id", "outcome") == [
        (8, "malformed")
    ]


def test_landing_preserves_unquoted_numbers_verbatim(spark, tmp_path):
    elements = r'{"nav": 12.50}, {"nav" : 1e2 , "date": 1.10}, {"nav": "\"nav\": 1.0,"}'
    landed = land_payloads(
        make_payloads_df(spark, make_nav_payload(1, f'{{"data": [{elements}]}}')),
        str(tmp_path),
    )
    assert collect_rows(landed, "nav", "date") == [
        ('"nav": 1.0,', None),
        ("12.50", None),
        ("1e2", "1.10"),
    ]


def test_unquoted_prices_parse_like_quoted_prices_at_any_magnitude(spark):
    body = '{"data": [{"date": "01-01-2024", "nav": %s}]}'
    prices = ["0.0005", "12345678.5", "1e2", '"1e2"']
    input_df = make_payloads_df(
        spark,
        *[
            make_nav_payload(fetch_id, body % price)
            for fetch_id, price in enumerate(prices)
        ],
    )
    quotes = payloads.filter_valid_quotes(
        payloads.parse_elements(payloads.parse_fetches(input_df))
    )
    assert collect_rows(quotes, "nav") == [(0.0005,), (12345678.5,)]


def test_merge_cleans_up_temporary_files(spark, tmp_path):
    history = PriceHistory(spark, str(tmp_path))
    files_before = set(Path(get_checkpoint_dir(spark)).rglob("*"))
    history.merge(make_payloads_df(spark, make_nav_payload(1, {"01-01-2024": "5"})))
    assert set(Path(get_checkpoint_dir(spark)).rglob("*")) <= files_before
    assert collect_rows(history.read(), "date", "nav") == [(day(1), 5.0)]


def test_failed_batch_cleans_up_temporary_files(spark):
    files_before = files.list_names(spark, get_checkpoint_dir(spark))
    with pytest.raises(InterruptedError), working_table(spark.range(3)) as df:
        assert df.count() == 3
        raise InterruptedError
    assert files.list_names(spark, get_checkpoint_dir(spark)) == files_before
