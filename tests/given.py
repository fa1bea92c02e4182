"""Tables from rows that a test lists."""

from kpiloom.sources.tables import SCHEMAS, Tables


class Given(Tables):
    """Each table has the rows given for it; columns left out are null."""

    def __init__(self, spark, **rows):
        super().__init__(spark, "")
        self.rows = rows

    def table(self, name):
        columns = SCHEMAS[name].names
        return self.spark.createDataFrame([tuple(map(row.get, columns)) for row in self.rows.get(name, [])], SCHEMAS[name])
