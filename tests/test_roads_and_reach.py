"""Roads cut at borders, GeoJSON of every type, and points within reach. All rows are made up for the tests."""

import json
import math
import random

from tests.test_town_recipes import folder_of, line
from townframe.functions.geodesy import METRES_TO_MILES, with_geodesic_m
from townframe.operators.reach import pairs_within
from townframe.plans import directory, roads, towns
from townframe.sources import readers
from townframe.sources.geojson import lines_of, with_shapes


def square(code, x, y, side, shape=None, hole=None):
    corners = [(x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y)]
    rings = [corners] + ([[(hole[0], hole[1]), (hole[0], hole[1] + hole[2]), (hole[0] + hole[2], hole[1] + hole[2]), (hole[0] + hole[2], hole[1]), (hole[0], hole[1])]] if hole else [])
    return [(shape or code, code, *map(float, a), *map(float, b)) for ring in rings for a, b in zip(ring, ring[1:])]


def miles(spark, steps, borders):
    rows = [(segment, surface, 0, i, *map(float, ends)) for i, (segment, surface, *ends) in enumerate(steps)]
    ends = "x1 double, y1 double, x2 double, y2 double"
    found = roads.miles_inside(spark.createDataFrame(rows, f"segment_id long, surface string, part int, step int, {ends}"),
                               spark.createDataFrame(borders, f"shape_id string, area_code string, {ends}"))
    return {(r.county_fips, r.surface): (round(r.miles, 6), r.segments) for r in found.collect()}


def test_roads_are_cut_at_borders(spark):
    counties = square("a", 0, 0, 4, hole=(1, 1, 2)) + square("b", 4, 0, 4)
    assert miles(spark, [(1, "paved", -1, 2, 9, 2)], counties) == {(None, "paved"): (4.0, 1), ("a", "paved"): (2.0, 1), ("b", "paved"): (4.0, 1)}
    # along the common border, along the rim of the hole, touching a corner, and of no length
    assert miles(spark, [(1, None, 4, -1, 4, 3)], counties) == {(None, None): (1.0, 1), ("a", None): (3.0, 1), ("b", None): (3.0, 1)}
    assert miles(spark, [(1, "x", 1, 0.5, 1, 3.5)], counties) == {("a", "x"): (3.0, 1)}
    assert miles(spark, [(1, "x", -1, 1, 1, -1), (2, "x", 5, 1, 5, 1)], counties) == {(None, "x"): (round(math.sqrt(8), 6), 1)}


def test_polygons_of_one_code_are_one_county(spark):
    halves = square("a", 0, 0, 4, "1") + square("a", 2, 0, 4, "2") + square("a", 2, 0, 4, "3")
    assert miles(spark, [(1, "x", -1, 1, 7, 1), (2, "x", 2, 1, 2, 3), (2, "x", 2, 1, 2, 3)], halves) == {(None, "x"): (2.0, 1), ("a", "x"): (10.0, 2)}


def test_cut_roads_equal_small_steps(spark):
    draw = random.Random(4)
    county = [(0, 0), (9, 1), (5, 4), (8, 9), (1, 7), (3, 3)]
    borders = [("s", "a", *map(float, p), *map(float, q)) for p, q in zip(county, county[1:] + county[:1])]
    steps = [(i, "x", *(draw.uniform(-1, 10) for _ in range(4))) for i in range(30)]

    def inside(x, y):
        return sum((q > y) != (v > y) and x < p + (y - q) * (u - p) / (v - q) for (_, _, p, q, u, v) in borders) % 2

    fine, wanted = 4000, 0.0
    for _, _, p, q, u, v in steps:
        at = [(k + 0.5) / fine for k in range(fine)]
        wanted += math.hypot(u - p, v - q) * sum(inside(p + t * (u - p), q + t * (v - q)) for t in at) / fine
    found = miles(spark, steps, borders)
    assert abs(found["a", "x"][0] - wanted) < 0.05
    assert abs(sum(m for m, _ in found.values()) - sum(math.hypot(u - p, v - q) for _, _, p, q, u, v in steps)) < 1e-5


def test_road_miles_add_up(spark, sf001):
    total = {}
    for r in roads.road_segments_clean(spark, sf001).where("wkt IS NOT NULL").collect():
        places = [tuple(map(float, p.split())) for p in r.wkt[len("LINESTRING ("):-1].split(", ")]
        total[r.surface] = total.get(r.surface, 0) + sum(math.dist(a, b) for a, b in zip(places, places[1:])) / 1609.344
    found = {}
    for r in roads.road_miles_by_county(spark, sf001).collect():
        found[r.surface] = found.get(r.surface, 0) + r.miles
    assert found.keys() == total.keys() and all(abs(found[k] - total[k]) < 1e-4 for k in total)


def test_every_geometry_is_read(spark, tmp_path):
    point, route = {"type": "Point", "coordinates": [1, 2, 9]}, {"type": "LineString", "coordinates": [[0, 0], [1, 1, 5, 6]]}
    ring = [[0, 0], [1, 0], [1, 1], [0, 0]]
    shapes = [point, route, {"type": "MultiPoint", "coordinates": [[1, 2], [3, 4]]}, {"type": "MultiPolygon", "coordinates": [[ring, ring], [ring]]}, None,
              {"type": "GeometryCollection", "geometries": []},
              {"type": "GeometryCollection", "geometries": [route, {"type": "GeometryCollection", "geometries": [{"geometries": [point, route], "type": "GeometryCollection"}]}]}]
    df = spark.createDataFrame([(i, json.dumps(s) if s else None) for i, s in enumerate(shapes)], "i int, g string")
    found = {r.i: (r.kinds, r.lines) for r in with_shapes(df, "g").selectExpr("i", "shapes.kind AS kinds", "shapes").withColumn("lines", lines_of("shapes")).collect()}
    assert {i: (k, len(n)) for i, (k, n) in found.items()} == {
        0: (["Point"], 0), 1: (["LineString"], 1), 2: (["Point", "Point"], 0), 3: (["Polygon", "Polygon"], 3), 4: ([], 0), 5: ([], 0),
        6: (["LineString", "Point", "LineString"], 2)}
    (tmp_path / "f.json").write_text(json.dumps({"type": "FeatureCollection", "features": [{"type": "Feature", "properties": {"n": i}, "geometry": s} for i, s in enumerate(shapes)]}))
    rows = [(r.n, r.part, r.wkt) for r in readers.read_geojson(spark, str(tmp_path)).collect()]
    assert {r[0] for r in rows} == set(range(7)) and len(rows) == 11
    assert {(0, 0, "POINT (1.0 2.0)"), (4, None, None), (3, 1, "POLYGON ((0.0 0.0, 1.0 0.0, 1.0 1.0, 0.0 0.0))"), (6, 2, "LINESTRING (0.0 0.0, 1.0 1.0)")} <= set(rows)


def test_pairs_within_equal_all_pairs(spark):
    draw = random.Random(3)
    places = [(draw.uniform(-180, 180), draw.choice((-1, 1)) * draw.uniform(84, 90)) for _ in range(60)] + [(draw.choice((-1, 1)) * draw.uniform(178, 180), draw.uniform(-3, 3)) for _ in range(60)]
    places += [(draw.uniform(-95, -90), draw.uniform(40, 44)) for _ in range(60)] + [(None, 1.0), (1.0, None), (0.0, 90.0), (180.0, 0.0), (-180.0, 0.0)]
    a = spark.createDataFrame([(i, *p) for i, p in enumerate(places)], "a int, lon double, lat double")
    b = a.withColumnRenamed("a", "b")
    both = a.join(b.withColumnsRenamed({"lon": "lon2", "lat": "lat2"}), a.lat.isNotNull() & a.lon.isNotNull())
    apart = {(r.a, r.b): r.d for r in with_geodesic_m(both, "d", "lat", "lon", "lat2", "lon2").select("a", "b", "d").collect() if r.d is not None}
    for radius in (50_000.0, 400_000.0):
        wanted = {pair for pair, d in apart.items() if d <= radius}
        found = [(r.a, r.b) for r in pairs_within(a, b, ["a"], ["b"], radius).collect()]
        assert len(found) == len(set(found)) and set(found) == wanted and len(wanted) > 200


def test_beds_are_shared_by_all_within_reach(spark, tmp_path):
    town = lambda fips, point, n, year=2019, **v: {"fips": fips, "county": "C", "geo_name": fips, "year": f"{year}-07-01T00:00:00.000", "primary_point": point, "estimate": n, **v}
    bed = lambda i, beds, lon, lat, status="OPEN": {"hospital_id": i, "beds": beds, "longitude": lon, "latitude": lat, "status": status}
    folder = folder_of(
        spark, tmp_path,
        city_population=[town("a", "POINT (-93.0 42.0)", 3000), town("a", None, 1000, county="D"), town("b", "POINT (-93.1 42.1)", 1000), town("c", "POINT (-80.0 42.0)", 10),
                         town("d", None, 10), town("e", "POINT (-93.0 42.0)", 10, 2018), town("z", "POINT (-70.0 42.0)", 0)],
        hospitals=[bed(1, 50, -93.0, 42.0), bed(2, 50, -93.0, 42.0, "CLOSED"), bed(3, -999, -93.0, 42.0), bed(4, 9, None, 42.0), bed(5, 9, -70.0, 42.0)])
    found = {r.fips: tuple(r)[1:] for r in towns.town_bed_access(spark, folder).collect()}
    assert found == {"a": (4000.0, 1, 10.0), "b": (1000.0, 1, 10.0), "c": (10.0, 0, 0.0), "z": (0.0, 0, 0.0)}


def test_beds_add_up(spark, sf001):
    found = towns.town_bed_access(spark, sf001).collect()
    hospitals = spark.read.parquet(f"{sf001}/hospitals.parquet").where("status = 'OPEN' AND beds > 0").collect()
    places = towns.town_bed_access(spark, sf001, 12_000)  # reaches everywhere
    assert abs(sum(r.population * r.beds_per_1000 / 1000 for r in places.collect()) - sum(h.beds for h in hospitals if h.latitude is not None and h.longitude is not None)) < 1e-6
    assert all(0 <= r.hospitals <= len(hospitals) for r in found) and METRES_TO_MILES > 0


def test_town_years_of_all_sources(spark, tmp_path):
    nan = float("nan")
    town = lambda fips, name, year: {"fips": fips, "county": "C", "geo_name": name, "year": f"{year}-07-01T00:00:00.000", "estimate": 5}
    money = lambda source, **v: {"source": source, **v}
    folder = folder_of(
        spark, tmp_path, city_population=[town("1", "FT. DODGE", 2015), town("2", "Ames", 2015), town("3", "Twin", 2015), town("4", "TWIN", 2015)],
        public_finance=[money("property_values", city_fip="1", assessment_year=2015, residential=1.0, commercial=nan), money("property_values", city_fip="1", assessment_year=2015, agricultural=2.0),
                        money("property_values", city_fip="9", assessment_year=2012), money("property_values", assessment_year=2012, residential=1.0),
                        money("sales_tax_quarterly", city=" fort dodge", quarter_ending="20150331", taxable_sales=3.0), money("sales_tax_quarterly", city="Twin", quarter_ending="20150331", taxable_sales=3.0),
                        money("sales_tax_quarterly", city="Fort Dodge ", quarter_ending="2015/06/30", taxable_sales=4.0), money("sales_tax_quarterly", city="Ames", taxable_sales=4.0)],
        liquor_sales=[line("1", city="AMES", sale_dollars=2.0), line("1", city="AMES", sale_dollars=2.0), line("2", 2, city="ames ", sale_dollars=nan), line("3", 3, city="Ames", state="XX"),
                      line("4", city="Ames", date="2016-01-01T00:00:00.000"), line("5", city="  ", sale_dollars=1.0)])
    found = {(r[0], r[1]): tuple(r)[2:] for r in towns.town_year_panel(spark, folder).collect()}
    assert found == {("1", 2015): (5.0, 3.0, 7.0, None, None), ("2", 2015): (5.0, None, None, 2, 2.0), ("2", 2016): (None, None, None, 1, None),
                     ("3", 2015): (5.0, None, None, None, None), ("4", 2015): (5.0, None, None, None, None), ("9", 2012): (None,) * 5}


def test_directory_completes_entries(spark, tmp_path):
    shape = lambda i, layer, code, x, y, side: {"shape_id": i, "layer": layer, "area_code": code, "name": code,
                                                "wkt": f"POLYGON (({x} {y}, {x + side} {y}, {x + side} {y + side}, {x} {y + side}, {x} {y}))"}
    home = {"source": "retirement_homes", "name": "H", "city": " ", "point": "POINT (1 1)"}
    folder = folder_of(
        spark, tmp_path, area_shapes=[shape(1, "zip", "10001", 0, 0, 2), shape(2, "zip", "10000", 2, 0, 2), shape(3, "county", "19001", 0, 0, 4), shape(4, "city", "7", 0, 0, 4)],
        hospitals=[{"hospital_id": 1, "name": "A", "city": "FT. DODGE", "zip": "712", "longitude": 2.0, "latitude": 1.0}, {"hospital_id": 2, "name": "B", "zip": "10009-1", "longitude": 2.0}],
        fire_departments=[{"fdid": "f", "fd_name": "F", "hq_zip": "ST 123456789", "hq_location": "POINT (9 9)"}], schools=[{"district_school_id": 5, "school_name": "S"}],
        child_care_providers=[{"provider_id": 6, "provider_name": "P", "community": "ames"}],
        place_listings=[{"record_id": 8, **home}, {"record_id": 7, **home}, {"record_id": 9, "source": "gazetteer", "name": "G"},
                        {"record_id": 3, "source": "emergency_services", "name": "E", "longitude": 3.0, "latitude": 3.0}])
    found = {(r[0], r[1]): tuple(r)[2:] for r in directory.facility_directory(spark, folder).collect()}
    assert found == {
        ("hospital", "1"): ("A", "Fort Dodge", "10000", "19001", 2.0, 1.0), ("hospital", "2"): ("B", None, "10009", None, None, None),
        ("fire", "f"): ("F", None, "12345", None, 9.0, 9.0), ("school", "5"): ("S", None, None, None, None, None), ("child_care", "6"): ("P", "Ames", None, None, None, None),
        ("retirement_homes", "7"): ("H", None, "10001", "19001", 1.0, 1.0), ("emergency_services", "3"): ("E", None, None, "19001", 3.0, 3.0)}
