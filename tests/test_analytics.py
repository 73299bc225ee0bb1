"""Test reports and audits on small examples with hand-computed expected results."""

from railstar.analytics import audits, journeys, network, service, timetable
from railstar.schemas import LOAD_DATE
from railstar.sources.inline import create_local_dataframe
from tests.samples import bronze_schedules, day, schedule, stop, table
from tests.support import assert_rows


def calls(spark, *rows):
    """Build a fact table of train arrivals and departures at one platform on Monday."""
    common_fields = {"location_key": "hub", "schedule_date": day(0), "platform": "1"}
    columns = ("cif_train_uid", "public_arrival", "public_departure")
    return table(
        spark, "stored_stops", [common_fields | dict(zip(columns, row)) for row in rows]
    )


def make_overlapping_stops(spark, n_trains):
    """Build a fact table of ``n_trains`` trains occupying one platform from 09:00 through 09:05."""
    return spark.range(n_trains).selectExpr(
        "'hub' AS location_key",
        "DATE '2025-03-03' AS schedule_date",
        "'1' AS platform",
        "string(id) AS cif_train_uid",
        "'0900' AS public_arrival",
        "'0905' AS public_departure",
    )


def test_same_minute_departures_have_zero_headway(spark):
    departures = [
        ("A", "0600"),
        ("A", "0600"),
        (None, "0600"),
        ("B", "0607"),
        ("C", "2400"),
    ]
    fact_df = calls(spark, *((train_uid, None, time) for train_uid, time in departures))
    assert_rows(
        service.departure_headways(fact_df),
        [("hub", day(0), 3, "0600", "0607", 7, 3.5)],
    )


def test_connections_exclude_same_train(spark):
    same_train = [("A", "0900", "0905"), ("A", None, "0910")]
    other_trains = [("B", "0906", "0904"), ("C", None, "1000"), ("D", "0956", None)]
    connections_df = service.interchange_connections(
        calls(spark, *same_train, *other_trains)
    )
    assert_rows(connections_df, [("hub", day(0), 3, 2, (60 + 54) / 2)])


def test_platform_conflicts_count_overlaps_between_different_trains(spark):
    same_train = [("A", "0900", "0905"), ("A", "0900", "0905"), ("A", "0902", "0910")]
    other_trains = [("B", "0905", None), ("C", "0911", "0912"), ("D", "0906", "0901")]
    conflicts_df = service.platform_conflicts(calls(spark, *same_train, *other_trains))
    assert_rows(conflicts_df, [("hub", day(0), "1", 4, 2, "0905")])


def test_counts_billions_of_pairs_without_materializing_them(spark):
    n_trains = 100_000
    fact_df = make_overlapping_stops(spark, n_trains)
    n_pairs = n_trains * (n_trains - 1) // 2
    assert_rows(
        service.platform_conflicts(fact_df),
        [("hub", day(0), "1", n_trains, n_pairs, "0900")],
    )
    assert_rows(
        service.interchange_connections(fact_df),
        [("hub", day(0), n_trains, n_trains, 5.0)],
    )


def test_schedule_precedence_is_cancellation_then_overlay_then_permanent(spark):
    schedules_df = bronze_schedules(
        spark,
        schedule("T", None, day(2), day(2), cif_stp_indicator="C"),
        schedule("T", [stop("B", "0900")], day(1), day(2), cif_stp_indicator="O"),
        schedule("T", [stop("A", "0900")], day(0), day(2)),
    )
    assert_rows(
        timetable.effective_timetable(schedules_df).drop("load_date", "cif_train_uid"),
        [
            (day(0), 3, "P", False, 1),
            (day(1), 2, "O", False, 2),
            (day(2), 1, "C", True, 3),
        ],
    )
    effective_df = timetable.effective_stop_counts(schedules_df).filter(
        "effective_stops > 0"
    )
    assert_rows(effective_df, [(day(0), "A", 1, 1), (day(1), "B", 1, 1)])


def test_overnight_journey_extends_into_next_day(spark):
    schedules_df = bronze_schedules(
        spark,
        schedule("Night", [stop("A", None, "2300"), stop("B", "0600")]),
        schedule("Dawn", [stop("B", None, "0600"), stop("A", "0700")], day(1), day(1)),
        schedule("Noon", [stop("B", None, "1200"), stop("A", "1300")], day(1), day(1)),
    )
    overnight_df = journeys.journey_summaries(schedules_df).filter("record_id = 1")
    assert_rows(overnight_df, [(1, "A", "B", 2, 2, 0, 1, 420)])
    expected_peaks = [("KA", day(0), 1, 1, "2300"), ("KA", day(1), 3, 2, "0600")]
    assert_rows(journeys.peak_trains(schedules_df), expected_peaks)


def test_running_times_handle_half_minutes_and_midnight_rollover(spark):
    def make_run(train_uid, departure, pass_time):
        return schedule(
            train_uid,
            [stop("A") | {"departure": departure}, stop("B") | {"pass": pass_time}],
        )

    runs = (
        make_run("T1", "2358H", "0002"),
        make_run("T2", "0900", "0905"),
        make_run("T3", "0900", None),
    )
    times_df = network.running_times(bronze_schedules(spark, *runs))
    assert_rows(times_df, [("A", "B", 2, 3.5, 4.25, 5)])


def test_minimum_transfer_time_applies_only_when_changing_trains(spark):
    schedules_df = bronze_schedules(
        spark,
        schedule("Too early", [stop("HUB", None, "0559"), stop("A", "0601")]),
        schedule(
            "Out",
            [stop("HUB", None, "0600"), stop("A", "0610", "0611"), stop("B", "0620")],
        ),
        schedule(
            "Missed", [stop("A", None, "0614"), stop("C", "0630"), stop("D", "0640")]
        ),
        schedule(
            "Caught", [stop("A", None, "0615"), stop("C", "0700"), stop("HUB", "0800")]
        ),
        schedule("Inbound", [stop("E", None, "0900"), stop("HUB", "0930")]),
    )
    hub_df = create_local_dataframe(spark, [["HUB"]], "tiploc_code string")
    arrivals_df = network.compute_earliest_arrivals(schedules_df, hub_df, day(0))
    assert_rows(arrivals_df, [("A", 370), ("B", 380), ("C", 420)])
    expected_rides = [("HUB", 0), ("A", 1), ("B", 1), ("C", 2), ("D", 2), ("E", None)]
    assert_rows(network.compute_min_rides(schedules_df, hub_df), expected_rides)


def test_association_requires_both_trains_to_stop_at_its_location(spark):
    trains = (
        schedule("T1", [stop("A"), stop("B")]),
        schedule("T2", [stop("B")]),
        schedule("T3", []),
    )
    schedules_df = bronze_schedules(spark, *trains).withColumnRenamed(
        LOAD_DATE, "landing_day"
    )
    associations = [
        ("T2", "B"),
        ("T2", "A"),
        ("T2", "A"),
        ("T3", "B"),
        ("T4", "B"),
        (None, "B"),
    ]
    associations_df = create_local_dataframe(
        spark,
        [
            (day(0), "T1", assoc_uid, "join", location)
            for assoc_uid, location in associations
        ],
        "landing_day date, main_train_uid string, assoc_train_uid string, category string, "
        "location string",
    )
    invalid_df = audits.find_invalid_associations(associations_df, schedules_df)
    assert_rows(
        invalid_df.select("cif_train_uid", "location", "problem"),
        [
            ("T2", "A", "not_calling"),
            ("T3", "B", "not_calling"),
            ("T4", "B", "unknown_train"),
            (None, "B", "unknown_train"),
        ],
    )


def test_suggests_known_code_for_case_or_whitespace_mismatch(spark):
    route = [stop(code) for code in ("ELM", " elm", " elm", "OAK", None)]
    locations_df = table(
        spark, "stored_locations", [{"tiploc_code": "ELM"}, {"tiploc_code": None}]
    )
    unknown_df = audits.unknown_codes(
        bronze_schedules(spark, schedule("T", route)), locations_df
    )
    assert_rows(unknown_df, [(" elm", 2, "ELM"), ("OAK", 1, None)])
