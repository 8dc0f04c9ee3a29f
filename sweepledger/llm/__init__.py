"""Operations that prepare text corpora for language-model training.

Each module holds one operator over a DataFrame of documents; ``queries``
applies them to a folder of tables.  ``words`` turns whole texts into numpy
arrays inside Spark tasks, and ``tables`` stores intermediate results where
every executor can read them.
"""
