"""Statistical and predictive models of delay, price, volume and customer behaviour."""
