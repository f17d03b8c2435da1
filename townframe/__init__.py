"""townframe: regional and community statistics as Spark DataFrame jobs.

The package cleans raw public-administration tables, normalises place names and
geographic codes, rolls measures up by ZIP, town and county, finds each town's
nearest facilities, apportions ZIP measures to towns through polygon overlaps,
extracts tables and codebooks from saved web pages, and explains survey scores
with random forests and clustering.

Layout:

* ``sources``    readers and writers (Parquet with explicit schemas, text lines,
                 CSV, JDBC, GeoJSON, versioned publishing)
* ``functions``  ``Column -> Column`` builders (ZIP, point, date, name parsing,
                 geodesic distance, map projection, grade bands)
* ``operators``  ``DataFrame -> DataFrame`` building blocks (cleaning, reshaping,
                 windows, nearest and spatial joins, page parsing)
* ``plans``      the dataset recipes, one function per published result
* ``streaming``  incremental maintenance of the sale-line tables
"""

__version__ = "0.1.0"
