SELECT "date", rate, published_at FROM rates
