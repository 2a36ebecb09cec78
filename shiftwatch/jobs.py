"""Runnable jobs: each takes a session and the folder holding the input tables.

``data_dir`` holds ``shift_log``, ``booking_log``, ``cancel_log`` and
``shift_extract`` as Parquet.  Jobs that produce a table write it as a new
committed version under the session's warehouse directory (see
``shiftwatch.session``) and return the written rows; the others return the
report as a lazy DataFrame for the caller to collect or write.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from shiftwatch.plans import bookings as PB
from shiftwatch.plans import cancels as PC
from shiftwatch.plans import effects as PE
from shiftwatch.plans import facilities as PF
from shiftwatch.plans import models as PM
from shiftwatch.plans import profiles as PP
from shiftwatch.plans import quality as PQ
from shiftwatch.plans import ranges as PR
from shiftwatch.plans import schedules as PD
from shiftwatch.plans import shifts as PS
from shiftwatch.plans import state as PT
from shiftwatch.plans import workers as PW
from shiftwatch.session import output_dir, stream_checkpoint
from shiftwatch.sources import extract as X
from shiftwatch.sources.logs import load_logs, read_table, table_path
from shiftwatch.sources.tables import input_fingerprint, latest_path, read_latest, write_and_read, write_version
from shiftwatch.streaming import reports as SR
from shiftwatch.streaming import stateful as ST


def _logs(spark: SparkSession, data_dir: str):
    return load_logs(spark, data_dir)


# Profiles and economics


def shift_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return PP.shift_profile(read_table(spark, data_dir, "shift_log"))


def approx_shift_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return PP.shift_profile(read_table(spark, data_dir, "shift_log"), approx=True)


def booking_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return PP.booking_profile(read_table(spark, data_dir, "booking_log"))


def approx_booking_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return PP.booking_profile(read_table(spark, data_dir, "booking_log"), approx=True)


def cancel_action_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return PP.cancel_action_profile(read_table(spark, data_dir, "cancel_log"))


def shift_type_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    return PP.shift_type_economics(read_table(spark, data_dir, "shift_log"))


def shift_length_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    return PP.shift_length_economics(read_table(spark, data_dir, "shift_log"))


def charge_bracket_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    return PP.charge_bracket_economics(read_table(spark, data_dir, "shift_log"))


# Cancels


def cancel_severity_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return PC.cancel_severity_mix(read_table(spark, data_dir, "cancel_log"))


def cancel_lead_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return PC.cancel_lead_time_histogram(read_table(spark, data_dir, "cancel_log"))


def cancel_financial_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _logs(spark, data_dir)
    return PC.cancel_financial_impact(t.cancels, t.shifts)


# Workers


def worker_rebooking_after_cancel(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _logs(spark, data_dir)
    return PC.worker_rebooking_after_cancel(t.cancels, t.bookings)


def worker_cancel_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return PW.worker_cancel_frequency(read_table(spark, data_dir, "cancel_log"))


def top_cancelling_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    return PW.top_cancelling_workers(read_table(spark, data_dir, "cancel_log"))


def worker_reliability_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _logs(spark, data_dir)
    return PW.worker_reliability_by_volume(t.bookings, t.cancels)


def worker_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the worker scorecard table and return it."""
    t = _logs(spark, data_dir)
    return write_and_read(PW.worker_scorecard(t.bookings, t.cancels), output_dir(spark, data_dir, "worker_scorecard"))


def cancel_notice_by_worker_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _logs(spark, data_dir)
    return PW.cancel_notice_by_worker_tenure(t.bookings, t.shifts, t.cancels)


def worker_concentration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return PW.worker_concentration_curve(read_table(spark, data_dir, "cancel_log"))


def top_booking_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    return PW.top_booking_workers(read_table(spark, data_dir, "booking_log"))


def repeat_cancel_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _logs(spark, data_dir)
    return PW.repeat_cancel_pairs(t.cancels, t.bookings)


# Bookings and lead time


def booking_lead_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return PB.booking_lead_time_histogram(read_table(spark, data_dir, "booking_log"))


def cancel_rate_by_booking_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _logs(spark, data_dir)
    return PB.cancel_rate_by_booking_lead_time(t.bookings, t.cancels)


def cancel_rate_by_booking_window(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _logs(spark, data_dir)
    return PB.cancel_rate_by_booking_window(t.bookings, t.cancels)


def late_cancel_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _logs(spark, data_dir)
    return PB.late_cancel_origin(t.bookings, t.cancels)


def late_cancel_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _logs(spark, data_dir)
    return PB.late_cancel_lift(t.bookings, t.cancels)


def booking_cutoff_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _logs(spark, data_dir)
    return PB.booking_cutoff_sensitivity(t.bookings, t.cancels)


def cancel_severity_by_booking_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _logs(spark, data_dir)
    return PB.cancel_severity_by_booking_lead(t.bookings, t.cancels)


def booking_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the booking-outcome table (one row per booking and matching cancel) and return it."""
    t = _logs(spark, data_dir)
    return write_and_read(PB.booking_outcomes(t.bookings, t.cancels), output_dir(spark, data_dir, "booking_outcomes"))


def lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _logs(spark, data_dir)
    return PB.lead_time_quantiles(t.bookings, t.cancels)


def last_minute_effect_by_control(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _logs(spark, data_dir)
    return PE.last_minute_effect_by_control(t.shifts, t.bookings, t.cancels)


def standing_booking_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _logs(spark, data_dir)
    return PE.standing_booking_failure(t.bookings, t.cancels)


def booking_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _logs(spark, data_dir)
    return PE.booking_survival_curve(t.bookings, t.cancels)


def cancel_rate_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _logs(spark, data_dir)
    return PR.cancel_rate_ranges(t.bookings, t.cancels)


def worker_overlapping_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _logs(spark, data_dir)
    return PD.worker_overlapping_bookings(t.shifts, t.bookings, t.cancels)


def worker_cancel_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    return PD.worker_cancel_bursts(read_table(spark, data_dir, "cancel_log"))


def approx_top_cancelling_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    return PW.heavy_cancelling_workers(read_table(spark, data_dir, "cancel_log"))


# Shift segments and health


def cancel_rate_by_shift_type(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _logs(spark, data_dir)
    return PS.cancel_rate_by_shift_type(t.shifts, t.cancels)


def cancel_rate_by_shift_length(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _logs(spark, data_dir)
    return PS.cancel_rate_by_shift_length(t.shifts, t.cancels)


def cancel_rate_by_charge(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _logs(spark, data_dir)
    return PS.cancel_rate_by_charge(t.shifts, t.cancels)


def cancel_rate_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _logs(spark, data_dir)
    return PS.cancel_rate_by_weekday(t.shifts, t.cancels)


def cancel_rate_by_start_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _logs(spark, data_dir)
    return PS.cancel_rate_by_start_hour(t.shifts, t.cancels)


def cancel_rate_by_weekday_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _logs(spark, data_dir)
    return PS.cancel_rate_by_weekday_and_hour(t.shifts, t.cancels)


def marketplace_health(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _logs(spark, data_dir)
    return PS.marketplace_health(t.shifts, t.cancels)


def monthly_marketplace_health(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _logs(spark, data_dir)
    return PS.monthly_marketplace_health(t.shifts, t.cancels)


# Facilities


def facility_incident_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _logs(spark, data_dir)
    return PF.facility_incident_frequency(t.cancels, t.shifts)


def facility_gmv_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _logs(spark, data_dir)
    return PF.facility_gmv_at_risk(t.cancels, t.shifts)


def facility_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _logs(spark, data_dir)
    return PF.facility_scorecard(t.shifts, t.cancels)


def facility_booking_window_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _logs(spark, data_dir)
    return PF.facility_booking_window_impact(t.shifts, t.bookings, t.cancels)


def facility_retention_value(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _logs(spark, data_dir)
    return PF.facility_retention_value(t.cancels, t.shifts)


def top_facilities_by_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return PF.top_facilities_by_incidents(read_table(spark, data_dir, "cancel_log"))


def facility_month_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the facility-month table and return it."""
    t = _logs(spark, data_dir)
    return write_and_read(
        PF.facility_month_activity(t.shifts, t.cancels), output_dir(spark, data_dir, "facility_month_activity")
    )


def facility_churn_by_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return PF.facility_churn_by_exposure(facility_month_activity(spark, data_dir))


def facility_incident_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _logs(spark, data_dir)
    return PF.facility_incident_trend(t.shifts, t.cancels)


# State, ingestion and de-duplication


def current_shift_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current shift table and return it."""
    shifts = read_table(spark, data_dir, "shift_log")
    return write_and_read(PT.current_shift_state(shifts), output_dir(spark, data_dir, "current_shift_state"))


def shift_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table with one row per shift, joining postings, bookings and cancels, and return it."""
    t = _logs(spark, data_dir)
    whole = PT.shift_lifecycle(t.shifts, t.bookings, t.cancels)
    return write_and_read(whole, output_dir(spark, data_dir, "shift_lifecycle"))


def shift_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the version history table and return it."""
    shifts = read_table(spark, data_dir, "shift_log")
    return write_and_read(PT.shift_version_history(shifts), output_dir(spark, data_dir, "shift_version_history"))


def ingest_shift_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the raw export; write typed rows, quarantined raw rows and per-column bad-value counts."""
    raw = read_table(spark, data_dir, "shift_extract")
    write_version(X.quarantined_rows(raw), output_dir(spark, data_dir, "shift_extract_quarantine"))
    write_version(X.unparseable_counts(raw), output_dir(spark, data_dir, "shift_extract_bad_values"))
    return write_and_read(X.ingest_shift_extract(raw), output_dir(spark, data_dir, "shift_extract_typed"))


def upsert_shift_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the export into the current shift state and write the merged table.

    The merged version is fingerprinted by its inputs, so re-running with the
    same export and log writes nothing and returns the same table.
    """
    shifts = read_table(spark, data_dir, "shift_log")
    raw = read_table(spark, data_dir, "shift_extract")
    fingerprint = input_fingerprint(spark, shifts, raw, extra="upsert_shift_extract")
    write_version(X.quarantined_rows(raw), output_dir(spark, data_dir, "merged_extract_quarantine"), fingerprint)
    merged = PT.upsert_shift_extract(shifts, raw)
    return write_and_read(merged, output_dir(spark, data_dir, "merged_shift_state"), fingerprint)


def deduplicate_booking_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per booking event id, and the count of rows dropped for a NULL id."""
    events = read_table(spark, data_dir, "booking_log")
    write_version(PT.null_key_rows(events), output_dir(spark, data_dir, "booking_events_dropped"))
    return write_and_read(PT.deduplicate_events(events), output_dir(spark, data_dir, "booking_events"))


def deduplicate_cancel_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per cancel event id, and the count of rows dropped for a NULL id."""
    events = read_table(spark, data_dir, "cancel_log")
    write_version(PT.null_key_rows(events), output_dir(spark, data_dir, "cancel_events_dropped"))
    return write_and_read(PT.deduplicate_events(events), output_dir(spark, data_dir, "cancel_events"))


# Validation


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-column validation report of the four inputs and return it."""
    t = _logs(spark, data_dir)
    tables = {
        "shift_log": t.shifts,
        "booking_log": t.bookings,
        "cancel_log": t.cancels,
        "shift_extract": t.extract,
    }
    return write_and_read(PQ.data_quality_report(tables), output_dir(spark, data_dir, "data_quality_report"))


def orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _logs(spark, data_dir)
    return PQ.orphan_events(t.shifts, t.bookings, t.cancels)


def booking_lead_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _logs(spark, data_dir)
    return PQ.booking_lead_time_audit(t.bookings, t.shifts)


# Streaming: each job brings its stream up to date with everything present
# under ``data_dir`` (an available-now trigger), then returns the published
# result.  A stream's checkpoint and its published tables sit side by side
# under the session's checkpoint directory, so they are kept or lost together;
# a second run resumes where the first stopped and reads only new files.


def _stream_locations(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    base = stream_checkpoint(spark, data_dir, name)
    return f"{base}/checkpoint", f"{base}/output"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def streaming_booking_lead_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    ckpt, out = _stream_locations(spark, data_dir, "booking_lead_histogram")
    _run(SR.start_booking_lead_histogram(spark, table_path(data_dir, "booking_log"), ckpt, out))
    return SR.read_booking_lead_histogram(spark, out)


def streaming_cancel_severity_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    ckpt, out = _stream_locations(spark, data_dir, "cancel_severity_mix")
    _run(SR.start_cancel_severity_mix(spark, table_path(data_dir, "cancel_log"), ckpt, out))
    return SR.read_cancel_severity_mix(spark, out)


def streaming_daily_cancel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    ckpt, out = _stream_locations(spark, data_dir, "daily_cancel_counts")
    _run(SR.start_daily_cancel_counts(spark, table_path(data_dir, "cancel_log"), ckpt, out))
    return SR.read_daily_cancel_counts(spark, out)


def streaming_worker_cancel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    ckpt, out = _stream_locations(spark, data_dir, "worker_cancel_counts")
    _run(SR.start_worker_cancel_counts(spark, table_path(data_dir, "cancel_log"), ckpt, out))
    return SR.read_worker_cancel_counts(spark, out)


def streaming_facility_incident_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    ckpt, out = _stream_locations(spark, data_dir, "facility_incident_alerts")
    _run(SR.start_facility_incident_alerts(spark, table_path(data_dir, "cancel_log"), ckpt, out))
    return SR.read_facility_incident_alerts(spark, out)


def streaming_shift_state(spark: SparkSession, data_dir: str) -> DataFrame:
    ckpt, out = _stream_locations(spark, data_dir, "shift_state")
    _run(SR.start_shift_state(spark, table_path(data_dir, "shift_log"), ckpt, out))
    return SR.read_shift_state(spark, out)


def streaming_cancel_rate_by_booking_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    ckpt, out = _stream_locations(spark, data_dir, "cancel_rate_by_booking_lead")
    _run(
        ST.start_cancel_rate_by_booking_lead(
            spark, table_path(data_dir, "booking_log"), table_path(data_dir, "cancel_log"), ckpt, out
        )
    )
    return ST.read_cancel_rate_by_booking_lead(spark, out)


def marketplace_health_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    ckpt, out = _stream_locations(spark, data_dir, "marketplace_health_monitor")
    _run(
        ST.start_marketplace_health_monitor(
            spark, table_path(data_dir, "shift_log"), table_path(data_dir, "cancel_log"), ckpt, out
        )
    )
    return ST.read_marketplace_health_monitor(spark, out)

def streaming_monthly_marketplace_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly health monitor over the shift and cancel logs as streams; return its published summary."""
    ckpt, out = _stream_locations(spark, data_dir, "monthly_marketplace_health_monitor")
    _run(
        ST.start_monthly_marketplace_health_monitor(
            spark, table_path(data_dir, "shift_log"), table_path(data_dir, "cancel_log"), ckpt, out
        )
    )
    return ST.read_monthly_marketplace_health_monitor(spark, out)


# Learned models.  The booking risk model is saved under the warehouse so the
# scoring job can use it without the cancel log.


def _risk_model_state(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Where the risk model is saved, and the fingerprint of the logs it must have been fitted for."""
    logs = [read_table(spark, data_dir, name) for name in ("booking_log", "shift_log")]
    return output_dir(spark, data_dir, "late_cancel_risk_model"), input_fingerprint(spark, *logs)


def late_cancel_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the booking late-cancel risk model; return its terms and held-out metrics.

    Scoring finds the model through the ``saved`` table, written last: a run stopped
    half-way leaves the earlier model in use.
    """
    t = _logs(spark, data_dir)
    path, fingerprint = _risk_model_state(spark, data_dir)
    model, metrics = PM.fit_late_cancel_risk(t.bookings, t.cancels, t.shifts)
    pipeline = f"{path}/pipeline-{uuid.uuid4().hex}"
    model.write().save(pipeline)
    summary = write_and_read(PM.late_cancel_risk_summary(model, metrics, t.bookings, t.shifts), f"{path}/summary")
    saved = summary.select("base_rate", F.lit(pipeline).alias("pipeline"), F.lit(fingerprint).alias("fitted_for"))
    write_version(saved.limit(1), f"{path}/saved")
    return summary


def late_cancel_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every booking with the risk model saved for these logs, fitting it first if there is none."""
    from pyspark.ml import PipelineModel

    path, fingerprint = _risk_model_state(spark, data_dir)
    known = latest_path(spark, f"{path}/saved")
    if known is None or read_latest(spark, f"{path}/saved").first()["fitted_for"] != fingerprint:
        late_cancel_risk_model(spark, data_dir)
    saved = read_latest(spark, f"{path}/saved").first()
    model = PipelineModel.load(saved["pipeline"])
    bookings, shifts = (read_table(spark, data_dir, name) for name in ("booking_log", "shift_log"))
    return PM.score_bookings(model, bookings, shifts, saved["base_rate"])


def facility_churn_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _logs(spark, data_dir)
    return PM.facility_churn_risk(t.shifts, t.cancels)


def worker_reliability_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _logs(spark, data_dir)
    return PM.worker_reliability_segments(t.bookings, t.cancels)


def run_reliability_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the logs, then write every report as one committed snapshot; return its manifest."""
    import time

    from shiftwatch.plans.snapshot import write_snapshot

    stamp = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    return write_snapshot(spark, _logs(spark, data_dir), output_dir(spark, data_dir, "reliability_reports"), stamp)
