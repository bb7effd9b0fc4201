SELECT day FROM cal
