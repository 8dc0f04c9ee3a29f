"""DataFrame-to-DataFrame building blocks of the bookkeeping jobs."""
