"""Models fitted on the star schema. Predictive models are trained on earlier years and evaluated on the latest."""
