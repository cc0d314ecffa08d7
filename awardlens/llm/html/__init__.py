"""Extract the main content of web pages by classifying each node with gradient-boosted trees."""
