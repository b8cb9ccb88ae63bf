"""One entry point per job: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the shop's raw tables as ``<name>.parquet``
datasets. Jobs that store tables write under the session's shared work folder
(``spark.checkpoint.dir``), in a fresh folder per run, and return what they stored,
read back. Parameters take the shop's usual defaults; call the functions in
``wardrobe.plans`` directly to choose others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardrobe.operators import validation as v
from wardrobe.plans import analytics as a
from wardrobe.plans import desk as dk
from wardrobe.plans import erasure as er
from wardrobe.plans import history as hs
from wardrobe.plans import incremental as inc
from wardrobe.plans import learning as lr
from wardrobe.plans import loading as ld
from wardrobe.plans import matching as mt
from wardrobe.plans import planning as pl
from wardrobe.plans import reports as r
from wardrobe.plans import storing as st
from wardrobe.sources.storage import new_work_folder
from wardrobe.streaming import feeds as sf
from wardrobe.sources.tables import table_path
from wardrobe.sources.tables import Tables


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables.from_folder(spark, data_dir)


# ---------------------------------------------------------------- standing reports

def products_of_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of the products employee 1 looks after."""
    return r.products_of_employee(_t(spark, data_dir), employee_id=1)


def products_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accessories for mythical creatures: name and description."""
    return r.products_in_category(_t(spark, data_dir), "mythical", "accessory")


def served_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee and customer full names for every rental."""
    return r.served_customers(_t(spark, data_dir))


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend and priced-rental count per customer, sorted by id."""
    return r.customer_totals(_t(spark, data_dir))


def category_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product links per category name."""
    return r.category_sizes(_t(spark, data_dir))


def single_event_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who rented only for halloween, once per such rental."""
    return r.single_event_customers(_t(spark, data_dir), "halloween")


def idle_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees who look after no product."""
    return r.idle_employees(_t(spark, data_dir))


def employee_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products looked after per employee name."""
    return r.employee_workload(_t(spark, data_dir))


def category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accessories, costumes and total in the mythical category."""
    return r.category_breakdown(_t(spark, data_dir), "mythical")


def category_breakdown_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accessories, costumes and total for every listed category."""
    return r.category_breakdown_all(_t(spark, data_dir))


def category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mythical category's breakdown as three message lines."""
    return r.category_report(_t(spark, data_dir), "mythical")


def return_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reminder and overdue notices as of 2020-11-02 with the default offsets."""
    return r.return_notices(_t(spark, data_dir), as_of="2020-11-02")


def return_notices_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices of every day from 2020-10-01 to 2020-12-31."""
    return r.return_notices_range(_t(spark, data_dir), "2020-10-01", "2020-12-31")


# ---------------------------------------------------------------- analytics

def product_rental_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rentals per product."""
    return a.product_rental_counts(_t(spark, data_dir))


def top_rented_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most rented products with their rank."""
    return a.top_rented_products(_t(spark, data_dir), 10)


def unrented_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products in no rental item."""
    return a.unrented_products(_t(spark, data_dir))


def products_without_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products without any category link."""
    return a.products_without_category(_t(spark, data_dir))


def category_rental_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rented items and rentals per category."""
    return a.category_rental_counts(_t(spark, data_dir))


def frequent_products_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products making up at least 1% of rental items."""
    return a.frequent_products_approx(_t(spark, data_dir), 0.01)


def product_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, the most rentals holding it on one day and the first such day."""
    return a.product_peak_concurrency(_t(spark, data_dir))


def customer_spend_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers ranked by spend on current rentals."""
    return a.customer_spend_rank(_t(spark, data_dir))


def customers_without_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered customers who never rented."""
    return a.customers_without_rentals(_t(spark, data_dir))


def customer_rental_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since each customer's previous rental."""
    return a.customer_rental_gaps(_t(spark, data_dir))


def first_rental_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's first rental."""
    return a.first_rental_per_customer(_t(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers of each first-rental month renting again in later months."""
    return a.customer_cohort_retention(_t(spark, data_dir))


def customer_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers per country and city."""
    return a.customer_geography(_t(spark, data_dir))


def customer_event_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rentals per customer for each main event."""
    return a.customer_event_mix(_t(spark, data_dir))


def approx_distinct_customers_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per month."""
    return a.approx_distinct_customers_monthly(_t(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals and revenue per month."""
    return a.monthly_revenue(_t(spark, data_dir))


def revenue_by_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals, revenue and average price per event name."""
    return a.revenue_by_event(_t(spark, data_dir))


def employee_rental_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals, revenue and customers per employee id."""
    return a.employee_rental_counts(_t(spark, data_dir))


def employee_monthly_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees ranked by revenue taken in each month, ties sharing a rank."""
    return a.employee_monthly_revenue_rank(_t(spark, data_dir))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by year, month and event with subtotals."""
    return a.revenue_rollup(_t(spark, data_dir))


def rental_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreed rental length statistics per event name."""
    return a.rental_duration_stats(_t(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile price per event name."""
    return a.approx_price_quantiles(_t(spark, data_dir))


def event_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rented items per event name and category."""
    return a.event_category_counts(_t(spark, data_dir))


def rentals_out_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals out with customers on each day."""
    return a.rentals_out_by_day(_t(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rental rows delivered more than a day after their start."""
    return a.late_arrivals(_t(spark, data_dir), 1)


def stratified_rental_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """About 1% of current rentals from every event."""
    return a.stratified_rental_sample(_t(spark, data_dir), 0.01, seed=7)


def rental_items_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (product, rental) with first delivery and copies."""
    return a.rental_items_dedupe(_t(spark, data_dir))


# ---------------------------------------------------------------- validation checks

def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing required values across the seven tables."""
    return v.check_rows(_t(spark, data_dir), ["required"])


def check_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Over-long text and over-large product prices."""
    return v.check_rows(_t(spark, data_dir), ["width"])


def check_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed customer and employee phone numbers."""
    return v.check_rows(_t(spark, data_dir), ["phone"])


def check_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed customer and employee e-mail addresses."""
    return v.check_rows(_t(spark, data_dir), ["email"])


def check_house_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed customer house numbers."""
    return v.check_rows(_t(spark, data_dir), ["house_number"])


def check_postal_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer postal codes that are not five digits."""
    return v.check_rows(_t(spark, data_dir), ["postal_code"])


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product values outside their fixed sets."""
    return v.check_rows(_t(spark, data_dir), ["domain"])


def check_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product and rental prices not above zero."""
    return v.check_rows(_t(spark, data_dir), ["positive"])


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values held by more than one row."""
    return v.check_primary_keys(_t(spark, data_dir))


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """References to missing parent rows."""
    return v.check_foreign_keys(_t(spark, data_dir))


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per table, column and rule over every check."""
    return v.validation_summary(_t(spark, data_dir))


# ---------------------------------------------------------------- storing jobs

def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product table read under its declared schema."""
    return st.scan_products(spark, data_dir)


def table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals written to a folder, replaced by the halloween rentals, read back."""
    return st.replace_with_event(_t(spark, data_dir).rentals, new_work_folder(spark, "table_replace"), "halloween")


def bucketed_product_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee workload answered from products and employees bucketed by employee id."""
    t = _t(spark, data_dir)
    return st.workload_on_bucketed(t.products, t.employees, new_work_folder(spark, "bucketed"))


def sequence_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer renumbered 1..n."""
    return st.renumber_customers(_t(spark, data_dir).customers)


def identity_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers without an id numbered after the greatest existing id."""
    return st.number_new_customers(_t(spark, data_dir).customers)


def mark_rented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with availability 0 for every rented product, stored in a new folder."""
    t = _t(spark, data_dir)
    return st.store_marked_products(t.products, t.rental_items, new_work_folder(spark, "products_marked"))


def price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored price list, in name order."""
    return st.store_price_list(_t(spark, data_dir).products, new_work_folder(spark, "price_list"))


def price_list_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price list refreshed after every costume's price rises by 1.00."""
    return st.refresh_price_list_after_raise(_t(spark, data_dir).products, new_work_folder(spark, "price_refresh"))


def typed_ingest_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rentals as typed rows with the columns that failed to parse."""
    return st.typed_ingest_rentals(_t(spark, data_dir).rentals)


def upsert_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rentals feed merged by rental id in two delivery batches, re-running the second."""
    rentals = _t(spark, data_dir).rentals
    second = (F.abs(F.xxhash64("rental_id", "received_at")) % 2) == 1
    batches = [rentals.filter(~second), rentals.filter(second), rentals.filter(second)]
    return st.upsert_in_batches(batches, new_work_folder(spark, "upsert_rentals"))


def incremental_rental_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals delivered in (2020-06-01, 2020-07-01], in two runs of which the second resumes at the first one's mark."""
    rentals, folder = _t(spark, data_dir).rentals, new_work_folder(spark, "extract")
    first, second = [st.extract_since_last_mark(rentals, folder, until, first_since=dt.datetime(2020, 6, 1))
                     for until in (dt.datetime(2020, 6, 15), dt.datetime(2020, 7, 1))]
    return first.unionByName(second)


def rental_fact_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rented items with their rental's details, written partitioned by start month."""
    t = _t(spark, data_dir)
    return st.export_rental_facts(t.rentals, t.rental_items, new_work_folder(spark, "rental_facts"))


def customer_history_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per customer with their rentals and first and last dates."""
    return st.export_customer_histories(_t(spark, data_dir).rentals, new_work_folder(spark, "histories"))


# ---------------------------------------------------------------- loading

def _load_one(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    store = ld.RentalStore(spark, new_work_folder(spark, "store"))
    return ld.load_tables(_t(spark, data_dir), store, "0001", [table])[table]


def validated_append_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers accepted into an empty store."""
    return _load_one(spark, data_dir, "customers")


def validated_append_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees accepted into an empty store."""
    return _load_one(spark, data_dir, "employees")


def validated_append_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products accepted into an empty store after the employees."""
    return _load_one(spark, data_dir, "products")


def validated_append_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories accepted into an empty store."""
    return _load_one(spark, data_dir, "categories")


def validated_append_product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category links accepted into an empty store after products and categories."""
    return _load_one(spark, data_dir, "product_categories")


def validated_append_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals accepted into an empty store after customers and employees."""
    return _load_one(spark, data_dir, "rentals")


def validated_append_rental_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rental items accepted into an empty store after products and rentals."""
    return _load_one(spark, data_dir, "rental_items")


def nightly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """All seven feeds loaded into a fresh store; rows read, accepted and rejected per table."""
    store = ld.RentalStore(spark, new_work_folder(spark, "store"))
    return ld.nightly_load(_t(spark, data_dir), store, "0001")


def rental_returns_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The returned rentals loaded after a nightly load: every product's availability."""
    t, store = _t(spark, data_dir), ld.RentalStore(spark, new_work_folder(spark, "store"))
    ld.load_tables(t, store, "0001")
    return ld.returns_load(t, store, "0002")


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customers loaded, then every fiftieth one's personal data erased: the stored customers."""
    store = ld.RentalStore(spark, new_work_folder(spark, "store"))
    register = ld.load_tables(_t(spark, data_dir), store, "0001", ("customers",))["customers"]
    ids = register.select("customer_id").union(store.rejected("customers", "0001").select("customer_id"))
    return er.erase_customers(store, ids.filter(F.col("customer_id") % 50 == 0))


# ---------------------------------------------------------------- the desk

def overdue_rentals_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers to call on 2 November 2020 about rentals past their due day."""
    return dk.overdue_rentals_by_customer(_t(spark, data_dir), dt.date(2020, 11, 2))


def product_free_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each product can be rented in the last quarter of 2020."""
    return dk.product_free_periods(_t(spark, data_dir), dt.date(2020, 10, 1), dt.date(2020, 12, 31))


def rental_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals whose price was corrected."""
    return dk.rental_corrections(_t(spark, data_dir))


# ---------------------------------------------------------------- planning

def booking_copy_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numbered copy of its product that each booking gets."""
    return pl.booking_copy_plan(_t(spark, data_dir))


def unbeaten_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, the accepted products that none beats in price, rating and newness."""
    store = ld.RentalStore(spark, new_work_folder(spark, "store"))
    accepted = ld.load_tables(_t(spark, data_dir), store, "0001", ["product_categories"])
    return pl.unbeaten_products(accepted["products"], accepted["product_categories"])


# ---------------------------------------------------------------- figures kept current

def customer_totals_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose totals changed with the rentals delivered in June 2020."""
    rentals, totals = _t(spark, data_dir).rentals, inc.CustomerTotals(spark, new_work_folder(spark, "customer_totals"))
    totals.refresh(rentals, dt.datetime(2020, 6, 1))
    return totals.refresh(rentals, dt.datetime(2020, 7, 1))


def active_customers_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated customers who rented in the 30 days up to each day of 2020."""
    summaries = inc.store_daily_customers(_t(spark, data_dir).rentals, new_work_folder(spark, "daily_customers"))
    return inc.active_customers_by_day(summaries, dt.date(2020, 1, 1), dt.date(2020, 12, 31))


def rental_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rental's periods of validity, from two loads that share rentals, the first of them repeated."""
    rentals, history = _t(spark, data_dir).rentals, hs.RentalHistory(spark, new_work_folder(spark, "rental_history"))
    second = (F.abs(F.xxhash64("rental_id", "received_at")) % 2) == 1
    for load_id, batch in (("0001", rentals.filter(~second)), ("0002", rentals.filter(second)), ("0001", rentals.filter(~second))):
        history.load(batch, load_id)
    return history.periods()


# ---------------------------------------------------------------- matching

def shared_phone_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone numbers that several customers hold."""
    return mt.shared_phone_groups(_t(spark, data_dir))


def customer_household_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids grouped by shared phone numbers and e-mail addresses."""
    return mt.customer_household_groups(_t(spark, data_dir))


def duplicate_customer_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of customer ids sharing a normalised phone number."""
    return mt.duplicate_customer_candidates(_t(spark, data_dir))


def misspelt_customer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of customer ids in one city whose names differ by at most one slip of the pen."""
    return mt.misspelt_customer_pairs(_t(spark, data_dir))


def product_co_rental_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products sharing at least five rentals."""
    return mt.product_co_rental_pairs(_t(spark, data_dir), 5)


# ---------------------------------------------------------------- learning

def product_kind_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted accessory or costume for products without a kind."""
    return lr.product_kind_fill(_t(spark, data_dir))


def customer_value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers clustered into four value segments by recency, frequency and spend."""
    return lr.customer_value_segments(_t(spark, data_dir), k=4, seed=42)


# ---------------------------------------------------------------- streaming

def rental_feed_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rentals feed ingested as a stream: accepted rentals after the whole feed."""
    t = _t(spark, data_dir)
    employees = ld.load_employees(t.employees).accepted
    customers = ld.load_customers(t.customers).accepted
    ingest = sf.RentalFeedIngest(spark, new_work_folder(spark, "rental_stream"), customers, employees)
    ingest.run(table_path(data_dir, "rentals"), files_per_trigger=None).awaitTermination()
    return ingest.accepted()


def rental_items_stream_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product availability kept current from the rental-items stream."""
    t = _t(spark, data_dir)
    employees = ld.load_employees(t.employees).accepted
    customers = ld.load_customers(t.customers).accepted
    products = ld.load_products(t.products, employees).accepted
    rentals = ld.load_rentals(t.rentals, customers, employees).accepted
    stream = sf.ItemAvailability(spark, new_work_folder(spark, "items_stream"), products, rentals)
    stream.run(table_path(data_dir, "rental_items"), files_per_trigger=None).awaitTermination()
    return stream.current()


def daily_rentals_stream_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rentals per start day from the rentals stream, all windows closed."""
    windows = sf.DailyRentalWindows(spark, new_work_folder(spark, "daily_windows"))
    source = table_path(data_dir, "rentals")
    windows.run(source, files_per_trigger=None).awaitTermination()
    windows.end_feed()
    windows.run(source, files_per_trigger=None).awaitTermination()
    return windows.days()


def open_rentals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals still out, after both the rentals and the returns feed have streamed."""
    desk = sf.OpenRentals(spark, new_work_folder(spark, "open_rentals"))
    desk.run(table_path(data_dir, "rentals"), table_path(data_dir, "rental_returns"), files_per_trigger=None).awaitTermination()
    return desk.current()
