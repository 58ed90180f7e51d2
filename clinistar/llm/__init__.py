"""Operations on text corpora for language-model training data.

Deduplication, similarity joins, tokenisation, quality rules, exact search,
packing and chat rendering, each as one Spark job over whole tables. The
modules take DataFrames and return DataFrames; :mod:`clinistar.llm.queries`
applies them to a folder of stored tables.
"""
