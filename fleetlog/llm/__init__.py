"""Operations of a training-data pipeline: archives, filters, duplicates and
tokens. Each module is one operator; nothing else in the library uses them."""
