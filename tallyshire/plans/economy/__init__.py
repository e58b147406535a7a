"""Income and labour statistics, published for counties, states and other area types."""
