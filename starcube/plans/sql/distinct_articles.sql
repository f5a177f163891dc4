SELECT DISTINCT article FROM productdim
