"""First-year student retention analytics on Apache Spark.

The package is layered; each layer imports only from the ones before it:

``functions``   column expressions
``sources``     declared schemas, readers and writers
``operators``   DataFrame transformations parameterized by column name
``ml``          the risk model and the topic model
``plans``       named reports and views over a folder of tables
``jobs``        batch stages that persist their results
``streaming``   streaming jobs that keep stored results up to date
"""

__version__ = "0.1.0"
