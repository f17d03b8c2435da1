"""Listings, finance tables and the road layer, compared with SQL and plain Python."""

import json

import pytest

from tests.helpers import assert_same, duckdb_frame
from townframe.plans import finance, listings, roads

ZIP = "CASE WHEN regexp_matches(left(trim(zip), 5), '^[0-9]{5}$') THEN left(trim(zip), 5) END"
LON, LAT = (f"try_cast(nullif(regexp_extract({{0}}, 'POINT \\(([-0-9.]+) ([-0-9.]+)\\)', {i}), '') AS DOUBLE)" for i in (1, 2))
CASES = [
    (listings.geographic_features, f"""SELECT record_id, name, feature_class, state, county, {LON.format('point')} AS lon, {LAT.format('point')} AS lat,
        feature_class = 'Post Office' AND point LIKE 'POINT (%' AS located_post_office FROM (SELECT * REPLACE (coalesce(point, '') AS point)
        FROM place_listings) WHERE source = 'gazetteer'"""),
    (listings.ems_by_zip, f"""SELECT {ZIP} AS zip5, count(*) AS ems_organizations FROM place_listings
        WHERE source = 'emergency_services' AND state = 'ST' AND {ZIP} IS NOT NULL GROUP BY 1"""),
    (listings.retirement_homes_by_zip, f"""SELECT {ZIP} AS zip5, count(*) AS retirement_homes FROM (SELECT DISTINCT * EXCLUDE (record_id)
        FROM place_listings WHERE source = 'retirement_homes' AND state = 'ST') WHERE {ZIP} IS NOT NULL GROUP BY 1"""),
    (listings.assisted_living_by_zip, """SELECT regexp_extract(zip, '[0-9]{5}') AS zip5, CAST(coalesce(sum(occupancy), 0) AS BIGINT) AS assisted_living_occupancy
        FROM place_listings WHERE source = 'assisted_living' AND regexp_matches(zip, '[0-9]{5}') GROUP BY 1"""),
    (finance.child_welfare_by_county, f"""SELECT source, left(fips_county_code, 2) AS state_fips, right(fips_county_code, 3) AS county_fips, county, year,
        age_group, {LON.format('county_point')} AS lon, {LAT.format('county_point')} AS lat, child_population, abused_children, victims, confirmed,
        founded, not_confirmed FROM child_welfare"""),
    (finance.unemployment_by_county, """SELECT CAST(left(month_ending, 4) AS INTEGER) AS year, county_name, gnis_feature_id, left(county_fip, 2) AS state_fips,
        right(county_fip, 3) AS county_fips, CAST(coalesce(sum(first_payments), 0) AS BIGINT) AS first_payments,
        CAST(coalesce(sum(final_payments), 0) AS BIGINT) AS final_payments, CAST(coalesce(sum(weeks_compensated), 0) AS BIGINT) AS weeks_compensated,
        coalesce(sum(benefits_paid), 0) AS benefits_paid FROM public_finance WHERE source = 'unemployment_monthly' GROUP BY ALL"""),
    (finance.sales_tax_clean, """SELECT county_number, county_name, city, left(county_fip, 2) AS state_fips, right(county_fip, 3) AS county_fips, fiscal_year,
        CAST(coalesce(try_strptime(left(quarter_ending, 10), '%Y-%m-%d'), try_strptime(quarter_ending, '%Y/%m/%d'), try_strptime(quarter_ending, '%Y%m%d'))
        AS DATE) AS quarter_ending, number_of_returns, computed_tax, taxable_sales FROM public_finance WHERE source = 'sales_tax_quarterly'"""),
    (finance.property_values_clean, f"""SELECT tax_district_id, tax_district, assessment_year, left(county_fip, 2) AS state_fips,
        right(county_fip, 3) AS county_fips, county_name, right(city_fip, 5) AS place_fips, {LAT.format('tax_district_location')} AS lon,
        {LON.format('tax_district_location')} AS lat, residential, commercial, agricultural FROM public_finance WHERE source = 'property_values'"""),
    (finance.school_revenue_by_year, """SELECT fiscal_year, aea, dist, de_district, district_name, sum(amount) AS amount,
        CASE WHEN count(*) = count(revenues_per_pupil) THEN sum(revenues_per_pupil) END AS revenues_per_pupil
        FROM public_finance WHERE source = 'school_revenue' AND amount > 0 GROUP BY ALL"""),
]


@pytest.mark.parametrize("recipe,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_recipe_matches_sql(spark, sf001, recipe, sql):
    assert_same(recipe(spark, sf001), duckdb_frame(sf001, sql), digits=4)


def test_roads_are_single_flat_lines(spark, sf001):
    expected = {}
    for segment, feature in duckdb_frame(sf001, "SELECT * FROM road_segments").itertuples(index=False):
        shape = json.loads(feature)["geometry"] or {"type": None, "coordinates": None}
        at = shape["coordinates"]
        lines = {"LineString": [at], "MultiPolygon": sum(at, []) if shape["type"] == "MultiPolygon" else None, None: [None]}.get(shape["type"], at)
        expected |= {(segment, i if line else None): line and len(line) for i, line in enumerate(lines)}
    found = {(r.segment_id, r.part): r.wkt for r in roads.road_segments_clean(spark, sf001).collect()}
    assert {k: v and v.count(",") + 1 for k, v in found.items()} == expected
    points = [p.split() for v in found.values() if v for p in v[len("LINESTRING (") : -1].split(", ")]
    assert all(len(p) == 2 and 1e5 < float(p[0]) < 9e5 and 4.3e6 < float(p[1]) < 5e6 for p in points)
