"""Jobs and reports that apply and analyse the shipment and customer change feeds."""
