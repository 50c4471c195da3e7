"""Financial indicators. Each maps a :class:`~finmart.indicators.books.FactSource` to a table."""
